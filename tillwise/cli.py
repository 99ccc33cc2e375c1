"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.catalog import Job, get_retail_jobs
from tillwise.operators.classifiers import ModelSettings
from tillwise.session import build_session
from tillwise.sources.schemas import SchemaError
from tillwise.sources.store import Store

_OPTION_HELP = {
    "data_dir": "folder with the input tables; in place of the ledger also *.csv or a stored clean_transactions",
    "output_dir": "folder for tables, reports and models; earlier outputs of the same name are replaced",
    "model_dir": "a saved model, such as OUTPUT/best_model",
    "customers_dir": "a stored customer table, such as OUTPUT/customer_features",
    "report_dir": "folder for the CSV exports (default: reports/ in the output folder)",
    "customer_ids": "the customers to look up",
    "tokenizer_dir": "folder with the vocabulary files (default: the variable TOKENIZER_DIR)",
    "longest": "the longest list that is stored and served",
    "top_n": "length of each list",
    "k": "how many leading entries of a list are scored",
    "min_support": "least share of the baskets that must hold a product set",
    "min_confidence": "least confidence of a rule",
    "model": "the system whose logged predictions steer the hybrid",
    "home_country": "the country whose best sellers unknown visitors get",
    "standard_error": "of the estimates that pick the candidates; a larger one saves work",
    "sample_size": "number of customers to test on",
    "every": "keep running and look for new files this often, such as '1 minute'",
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job, print the first rows of its result and return the exit code."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        result_df = _run_job(build_session(args.master), args)
    except (FileNotFoundError, SchemaError) as error:
        print(f"tillwise: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show, truncate=60)
    return 0


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser from the signatures and docstrings of the jobs in ``offered`` (default: the retail jobs)."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or get_retail_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--master",
            help="where Spark runs, such as local[8]; leave out under spark-submit",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    defaults = {"output_dir": None} | {
        parameter.name: parameter.default for parameter in parameters
    }
    if "settings" in defaults:
        defaults |= dataclasses.asdict(defaults.pop("settings"))
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        help_text = _OPTION_HELP.get(name, "model setting")
        if name == "customer_ids":
            subparser.add_argument(
                flag, type=int, nargs="+", required=True, help=help_text
            )
        elif default is None or default is inspect.Parameter.empty:
            subparser.add_argument(flag, required=default is not None, help=help_text)
        else:
            subparser.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{help_text} (default: {default})",
            )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job. If ``--output-dir`` is set but the job does not accept it, write the result there under the job name."""
    arg_values = dict(vars(args))
    _, *parameter_names = inspect.signature(args.job).parameters
    if "settings" in parameter_names:
        fields = [field.name for field in dataclasses.fields(ModelSettings)]
        arg_values["settings"] = ModelSettings(
            **{field: arg_values[field] for field in fields}
        )
    result_df = args.job(spark, **{name: arg_values[name] for name in parameter_names})
    if args.output_dir and "output_dir" not in parameter_names:
        return Store(spark, args.output_dir).write(args.job.__name__, result_df)
    return result_df
