"""Plain Python model of letter values, backfill figures and the passes that write them.

Each function works through the rows one by one, as one would with paper and pencil.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

STAMP = dt.datetime(2024, 10, 31, 10, 15)
TERM = 4132  # inserted as '1', never updated
# Attribute ids of school, school id, milestone date, rate, absent and scheduled days.
BLOCKS = {"primary": (4134, 4130, 4125, 4122, 4123, 4124), "secondary": (4539, 4131, 4126, 4127, 4128, 4129)}
IDS = sorted({TERM, *BLOCKS["primary"], *BLOCKS["secondary"]})


def bare(text):
    return None if text is None else text.rstrip(" ")


def cents(number, end=""):
    return None if number is None else f"{number.quantize(Decimal('0.01'), ROUND_HALF_UP)}{end}"


def whole(number, width=3):
    return None if number is None else "*" if len(str(number)) > width else str(number)


class Tables:
    """The rows a refresh reads, with a lookup from student number to persons."""

    def __init__(self, con, reconciled, enrollments):
        self.reconciled, self.enrollments = reconciled, enrollments
        self.daily = con.execute("SELECT person_id, calendar_id, student_number, school, absence, day_no FROM daily_attendance").fetchall()
        self.store = con.execute("SELECT custom_id, person_id, attribute_id, value, updated_at, district_id FROM custom_student").fetchall()
        self.district = con.execute("SELECT district_id FROM district_setting").fetchone()[0]
        identities = {i: (owner, last, first) for i, owner, last, first in con.execute(
            "SELECT identity_id, person_id, last_name, first_name FROM person_identity").fetchall()}
        self.persons = con.execute("SELECT person_id, student_number, current_identity_id FROM person").fetchall()
        self.names = {person: identities[i] for person, _, i in self.persons if i in identities}
        self.by_number = defaultdict(list)
        for person, number, _ in self.persons:
            if number is not None and person in self.names:
                self.by_number[bare(number)].append(person)


def letter_values(reconciled):
    found = set()
    for number, _, _, *rest in reconciled:
        found.add((number, TERM, "1"))
        for ids, (school, code, day, rate, absent, days) in zip(BLOCKS.values(), (rest[:6], rest[6:]), strict=True):
            texts = (
                school, whole(code), day and day.strftime("%m/%d/%Y"), cents(rate and rate * 100, "%"), cents(absent),
                whole(days, 20 if ids[5] == 4129 else 3),
            )
            found |= {(number, i, text) for i, text in zip(ids, texts, strict=True)}
    return found


def figures(tables, block):
    """Figures of students without a primary school name or a secondary school id."""
    missing, service = (3, "P") if block == "primary" else (10, "S")
    students, spans = defaultdict(list), defaultdict(int)
    for row in tables.reconciled:
        if row[0] is not None:
            students[bare(row[0])].append(row)
    for _, person, calendar, kind, *_ in tables.enrollments:
        spans[person, calendar] += kind == service
    absences, last_day = defaultdict(list), defaultdict(int)
    for person, calendar, number, school, absence, day in tables.daily:
        own = students.get(bare(number), []) if number is not None else []
        if any(row[missing] is None for row in own):
            for row in own:
                for _ in range(spans.get((person, calendar), 0)):
                    key = (person, *row[:3], school)
                    last_day[key] = max(last_day[key], day)
                    absences[key] += [absence] if absence is not None else []
    found = []
    for key, last in last_day.items():
        total = sum(absences[key]) if absences[key] else None
        share = None if total is None else 100 * total / last
        row = (*key, cents(total), whole(last), cents(None if share is None else 100 - share, "%"))
        found.append(row if block == "primary" else (*row, cents(share, "%")))
    return found


def figure_values(rows, block):
    school, _, _, rate, absent, days = BLOCKS[block]
    values = set()
    for _, number, _, _, name, absent_days, scheduled, attended, *_ in rows:
        values |= {(number, school, name), (number, rate, attended), (number, absent, absent_days), (number, days, scheduled), (number, TERM, "1")}
    return values


def offers(tables, values):
    """Each value for each person with its student number: number, person, owner of the name, names, attribute, value."""
    return [(n, p, *tables.names[p], i, v) for n, i, v in values if n is not None for p in tables.by_number.get(bare(n), [])]


def upsert(store, offered, same=bare):
    """Stored rows that take another value, as {place: value}, and rows to add."""
    by_key = defaultdict(set)
    for _, person, _, _, _, attribute, value in offered:
        if value is not None:
            by_key[person, attribute].add(value)
    updates = {}
    for place, (_, person, attribute, value, *_) in enumerate(store):
        other = [v for v in by_key.get((person, attribute), ()) if same(v) != same(value or "")]
        if other and attribute != TERM:
            updates[place] = max(other)
    stored = {(person, attribute) for _, person, attribute, *_ in store}
    return updates, {(owner, i, v) for _, p, owner, _, _, i, v in offered if v is not None and (p, i) not in stored}


def after_passes(tables, passes, same=bare, store=None):
    """The store after ``passes``; rows they add have no id."""
    store = list(tables.store if store is None else store)
    for name in passes:
        values = letter_values(tables.reconciled) if name == "summary" else figure_values(figures(tables, name), name)
        updates, inserts = upsert(store, offers(tables, values), same)
        for place, value in updates.items():
            store[place] = (*store[place][:3], value, STAMP, store[place][5])
        store += [(None, *row, STAMP, tables.district) for row in inserts]
    return store


def results(tables):
    """Columns, as typed examples, and rows of what the jobs around one pass return."""
    values = letter_values(tables.reconciled)
    offered = offers(tables, values)
    updates, inserts = upsert(tables.store, offered)
    changed = [(tables.store[place], value) for place, value in updates.items()]
    stored = defaultdict(int)
    for _, person, attribute, *_ in tables.store:
        stored[person, attribute] += 1
    distinct, givers = defaultdict(set), defaultdict(list)
    for _, person, owner, last, first, attribute, value in offered:
        if value is not None:
            distinct[person, attribute].add(bare(value))
            if (person, attribute) not in stored:
                givers[owner, attribute, value].append((last, first))
    preview = [("update", r[0], r[1], r[2], *tables.names[r[1]][1:], r[3], value) for r, value in changed]
    preview += [("insert", None, p, i, *min(givers[p, i, v]), None, v) for p, i, v in inserts]
    backfills = {name: figures(tables, name) for name in BLOCKS}
    best = [_greatest(offered)] + [_greatest(offers(tables, figure_values(rows, name))) for name, rows in backfills.items()]
    conflicts = []
    for key in {key for each in best for key in each}:
        given = [each.get(key) for each in best]
        if len({bare(v) for v in given if v is not None}) > 1:
            conflicts.append((*key, *given, [n for n, v in zip(("summary", *BLOCKS), given, strict=True) if v is not None][-1]))
    text = lambda names: ", ".join(f"'' AS {n}" for n in names.split())
    key = "1::BIGINT AS person_id, 1::INT AS attribute_id"
    figure = f"1::BIGINT AS person_id, {text('student_number last_name first_name school absent_days days_scheduled att_rate')}"
    return {
        "letter_values": ("'' AS student_number, 1::INT AS attribute_id, '' AS value", list(values)),
        "offered_values": (
            f"'' AS student_number, 1::BIGINT AS person_id, 1::BIGINT AS identity_person_id, {text('last_name first_name')}, 1::INT AS attribute_id, '' AS value",
            offered,
        ),
        "changed_rows": (
            f"1::BIGINT AS custom_id, {key}, {text('old_value value')}, TIMESTAMP '2024-10-31 10:15:00' AS updated_at",
            [(*r[:4], value, STAMP) for r, value in changed],
        ),
        "added_rows": (f"{key}, '' AS value, TIMESTAMP '2024-10-31 10:15:00' AS updated_at, 1::INT AS district_id", [(*r, STAMP, tables.district) for r in inserts]),
        "previewed_changes": (f"'' AS action, 1::BIGINT AS custom_id, {key}, {text('last_name first_name old_value new_value')}", preview),
        "ambiguous_keys": (
            f"{key}, 1::BIGINT AS candidate_count, 1::BIGINT AS stored_rows", [(*k, len(v), stored.get(k, 0)) for k, v in distinct.items() if len(v) > 1]
        ),
        "primary_figures": (figure, backfills["primary"]),
        "secondary_figures": (f"{figure}, '' AS absent_pct", backfills["secondary"]),
        "pass_conflicts": (f"{key}, {text('summary_value primary_value secondary_value kept_pass')}", conflicts),
    }


def _greatest(offered):
    found = {}
    for _, person, _, _, _, attribute, value in offered:
        if value is not None and attribute != TERM:
            found[person, attribute] = max(value, found.get((person, attribute), value))
    return found
