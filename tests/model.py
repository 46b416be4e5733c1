"""Plain Python models of the survivorship rules, current enrollments and duplicate rows.

Each takes all rows of its tables and returns the rows a job must give. ``add_models``
puts the results in DuckDB tables, from which the statements of later jobs start.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from tests import letters as letter_model

PROGRAMS = {"Academy", "Campus"}


def bare(text):
    return None if text is None else text.rstrip(" ")


def less(a, b):
    return a is not None and b is not None and a < b


def any_case(text):
    return None if text is None else bare(text).lower()


def other_program(row, sibling, same):
    mine, theirs = same(row.secondary_school), same(sibling.secondary_school)
    programs = {same(p) for p in PROGRAMS}
    return mine in programs and theirs in programs and mine != theirs


def reconciled(rules):
    return rules["unique"] + list(rules["latest_primary"] | rules["lowest_secondary"] | rules["promoted"])


def current_enrollments(rows):
    """Open rows that start last among those of their person, calendar and service type."""
    spans = defaultdict(list)
    for row in rows:
        spans[row[1:4]].append(row)
    return [r for group in spans.values() for r in group if r[5] is None and r[4] == max(g[4] for g in group)]


def duplicates(store, letters, identities, same=bare):
    """Keys stored more than once, their rows, and later copies with the row each repeats."""
    keys = defaultdict(list)
    for custom_id, person, attribute, value in store:
        if attribute in letters:
            keys[person, attribute].append((custom_id, value))
    keys = {k: v for k, v in keys.items() if len(v) > 1}
    rows, copies = [], defaultdict(list)
    for (person, attribute), stored in keys.items():
        for custom_id, value in stored:
            if person in identities:
                owner, last, first = identities[person]
                rows.append((owner, last, first, custom_id, letters[attribute], value, len(stored)))
                if value is not None:
                    copies[owner, letters[attribute] if same is bare else same(letters[attribute]), same(value)].append(custom_id)
    ghosts = [(i, min(ids)) for ids in copies.values() for i in ids if i != min(ids)]
    return [(*k, len(v)) for k, v in keys.items()], rows, ghosts


def add_letter_models(con):
    """Tables of letter values, backfill figures and what a refresh pass does with them."""
    tables = letter_model.Tables(con, con.execute("FROM reconciled_summary").fetchall(), con.execute("FROM current_enrollments").fetchall())
    for name, (columns, rows) in letter_model.results(tables).items():
        add_table(con, name, f"SELECT {columns}", rows)


def add_table(con, name, like, rows):
    con.execute(f"CREATE TABLE {name} AS {like} LIMIT 0")
    if rows:
        given = pa.table({f"c{i}": list(column) for i, column in enumerate(zip(*rows, strict=True))})
        con.register("given", given)
        con.execute(f"INSERT INTO {name} FROM given")
        con.unregister("given")
