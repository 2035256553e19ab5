"""Command-line runner: ``python -m podiumcart <module>:<job> <data_dir> <out_dir> [--format parquet]``.

``<module>`` is a module under ``podiumcart`` (for example ``plans.games``) and ``<job>`` one of
its job functions of ``(spark, data_dir)``; the result is written to ``out_dir``. The session
is the one ``spark-submit`` provides (or a local one), with the settings of
``session.RECOMMENDED_CONF`` applied on top.
"""

from __future__ import annotations

import argparse
import importlib

from podiumcart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podiumcart")
    parser.add_argument("job", help="module:function, e.g. plans.games:medal_table_job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"podiumcart.{module_name}"), function_name)
    spark = build_session("podiumcart-" + function_name)
    job(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
