"""Command-line interface. Arguments are generated from each job's signature and help text from its docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyweave.jobs import (
    catalog,
    prices,
    ratings,
    regression,
    reviews,
    streams,
    vectors,
)
from tallyweave.session import build_session

JOBS = (
    prices.mean_price,
    prices.price_variance,
    prices.import_prices,
    prices.summarize_price_files,
    prices.update_feed_statistics,
    catalog.load_artists,
    catalog.load_quoted_artists,
    catalog.report_popularity,
    catalog.refresh_charts,
    catalog.refresh_catalog,
    reviews.import_reviews,
    reviews.index_reviews,
    reviews.build_tfidf_matrix,
    reviews.build_matrix_from_files,
    ratings.search_neighbor_settings,
    ratings.train_rating_model,
    ratings.publish_rating_model,
    ratings.rate_reviews,
    ratings.weigh_rating_words,
    ratings.estimate_missing_ratings,
    regression.pair_files,
    regression.train_with_holdout,
    regression.train_resumably,
    regression.publish_model,
    regression.predict_table,
    vectors.sign_vectors,
    vectors.index_vectors,
    vectors.search_index,
    streams.follow_feeds,
    streams.follow_feed_days,
    streams.follow_tags,
    streams.follow_vocabulary,
    streams.follow_review_scores,
    streams.follow_predictions,
    streams.follow_model,
    streams.follow_drift,
    streams.follow_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(prog="tallyweave")
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="store the job's result as Parquet instead of showing it",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                _to_kebab_case(job.__name__), help=summary, description=description
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_folder = options.pop("result")

    logging.basicConfig()
    logging.getLogger("tallyweave").setLevel(logging.INFO)
    result = job(build_session(job.__name__), **options)
    if result_folder:
        result.write.parquet(result_folder)
    else:
        result.show(truncate=40)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_hint = parameter.annotation
        arg_type = (get_args(type_hint) or (type_hint,))[0]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
            continue
        value_kwargs = {
            "type": arg_type,
            "nargs": "+" if get_origin(type_hint) is tuple else None,
        }
        option_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else value_kwargs
        )
        option = f"--{_to_kebab_case(parameter.name)}"
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
