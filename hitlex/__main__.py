"""Run one job from the command line.

    python -m hitlex top_terms /data/charts --show 20
    python -m hitlex ingest_all /data/charts --option folder=/shared/out
    python -m hitlex vocabulary_report /data/charts --out /shared/reports/vocabulary

Options are passed to the job as ``name=value``: whole numbers and ``true`` or
``false`` are converted, and an option that takes several values is repeated.
Without ``--out`` the result is printed; with it, the result replaces the table
at that path.
"""

from __future__ import annotations

import argparse
import inspect

from hitlex import jobs
from hitlex.session import build_session
from hitlex.sources import files
from hitlex.streaming import ingest as streams


STREAMS = {fn.__name__: fn for fn in (streams.chart_stream_ingest, streams.lyrics_stream_ingest,
                                      streams.token_stream_ingest, streams.ingest_resume)}


def job_names() -> list[str]:
    return sorted([*STREAMS, *(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and not name.startswith("load_"))])


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def job_options(job, items: list[str]) -> dict:
    """Options for a job from ``name=value`` items; a parameter with a tuple as default gets all its values."""
    several = {name for name, p in inspect.signature(job).parameters.items() if isinstance(p.default, tuple)}
    options: dict = {}
    for name, _, text in (item.partition("=") for item in items):
        if name in several:
            options.setdefault(name, []).append(text)
        else:
            options[name] = _value(text)
    return options


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hitlex", description="Run one hitlex job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--option", action="append", default=[], help="job option as name=value")
    parser.add_argument("--out", help="store the result as the table at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    job = STREAMS.get(args.job) or getattr(jobs, args.job)
    result = job(build_session(args.master), args.source, **job_options(job, args.option))
    if args.out:
        print(files.write_table(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
