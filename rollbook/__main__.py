"""Run one job from the command line and write its result.

    python -m rollbook <job> <tables folder> <output folder> [name=value ...]

``job`` is a function of :mod:`rollbook.plans.jobs` or :mod:`rollbook.streaming`
(``daily_absence_stream_totals``, ``school_day_absence_stream``,
``daily_correction_stream_merge``, ``summary_stream_refresh``). Parameters are
passed as ``name=value``; ``run_ts``/``as_of`` take ISO timestamps. The result is
written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import SparkSession

from rollbook.plans import jobs
from rollbook.streaming import daily_stream, summary_stream

TIMESTAMPS = {"run_ts", "run_ts2", "as_of"}


def _job(name: str):
    for module in (jobs, daily_stream, summary_stream):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def _value(name: str, text: str):
    if name in TIMESTAMPS:
        return dt.datetime.fromisoformat(text)
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> None:
    if len(argv) < 3:
        raise SystemExit(__doc__)
    name, tables, output, *rest = argv
    params = dict(arg.split("=", 1) for arg in rest)
    spark = SparkSession.builder.appName(f"rollbook-{name}").getOrCreate()
    result = _job(name)(spark, tables, **{k: _value(k, v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
