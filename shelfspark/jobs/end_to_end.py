"""Single entry point that orchestrates all four pipeline stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfspark.errors import InputError
from shelfspark.frames import create_literal_df
from shelfspark.jobs.dashboard import analytics_job
from shelfspark.jobs.ingest import clean_dumps, load_clean_job
from shelfspark.jobs.recommendations import recommend_job
from shelfspark.jobs.stages import Stage, run_stages
from shelfspark.jobs.training import train_job
from shelfspark.operators.als import AlsSettings
from shelfspark.sources.tables import has_table, read_table, table_path
from shelfspark.storage import resolve_output_folder


def end_to_end_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
    readers: str = "asking",
    sample_fraction: float = 1.0,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Run the clean, analytics, train and recommend stages, passing data through persisted tables.

    Reads the raw dumps, falling back to the JSON Lines input if there are none. Reruns skip up-to-date stages.
    ``stage`` runs only one of 'clean', 'analytics', 'train' and 'recommend'. ``readers`` selects the users to serve:
    'asking' (those in ``user_requests``) or 'all'. Returns the written recommendations, or the stage name if only
    an earlier stage was run.
    """
    if readers not in ("asking", "all"):
        raise InputError(
            f"The readers to serve are 'asking' or 'all', not '{readers}'."
        )
    work = resolve_output_folder(spark, output_dir)
    train = partial(
        train_job, spark, work, work, sample_fraction=sample_fraction, settings=settings
    )
    requests_dir = input_dir if readers == "asking" else None
    recommend = partial(
        recommend_job,
        spark,
        work,
        work,
        model_dir=f"{work}/model",
        requests_dir=requests_dir,
    )
    stages = [
        _build_clean_stage(spark, input_dir, work),
        Stage("analytics", partial(analytics_job, spark, work, work), needs=("clean",)),
        Stage("train", train, needs=("clean",), settings=(sample_fraction, settings)),
        Stage(
            "recommend",
            recommend,
            ("clean", "train"),
            [table_path(input_dir, "user_requests")],
            settings=readers,
        ),
    ]
    run_stages(spark, stages, work, only=stage)
    if stage not in (None, "recommend"):
        return create_literal_df(spark, [(stage,)], "finished_stage string")
    recommendations = read_table(spark, work, "final_recommendations")
    return recommendations.select(
        "user_id", "rank", "book_id", "title", "predicted_rating"
    )


def _build_clean_stage(spark: SparkSession, input_dir: str, work: str) -> Stage:
    dump_tables = ("raw_books", "raw_reviews")
    jsonl_sources = ("book_lines", "review_lines")
    has_dumps = any(has_table(spark, input_dir, name) for name in dump_tables)
    clean_job, input_names = (
        (clean_dumps, dump_tables) if has_dumps else (load_clean_job, jsonl_sources)
    )
    input_paths = [
        path
        for name in input_names
        for path in (table_path(input_dir, name), f"{input_dir}/{name}")
    ]
    return Stage(
        "clean", partial(clean_job, spark, input_dir, work), inputs=input_paths
    )
