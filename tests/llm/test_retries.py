"""Tests that results are unchanged when tasks fail partway and are retried, as after executor loss."""

from datetime import datetime

from pyspark import TaskContext

from reliefledger.llm.mixing import with_size_and_quality, plan_mix
from reliefledger.llm.queries import pack_for_training
from reliefledger.llm.warc import page_id_of, read_archives, write_archives
from tests.llm.corpus import prose, make_df_from_texts


def with_transient_task_failures(df):
    """Return the same rows, failing the first task attempt of each even partition after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2 == 0:
            raise RuntimeError("lost on purpose")

    return df.repartition(4).mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_change_packing_or_mixing_output(spark):
    docs_df = make_df_from_texts(spark, map(prose, range(200)))
    for job in (
        pack_for_training,
        lambda df: plan_mix(with_size_and_quality(df), [1], scale=0.5),
    ):
        assert sorted(job(with_transient_task_failures(docs_df)).collect()) == sorted(
            job(docs_df).collect()
        )


def test_archive_records_are_written_exactly_once(spark, tmp_path):
    pages_df = make_df_from_texts(spark, map(prose, range(200))).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )
    write_archives(
        with_transient_task_failures(pages_df),
        str(tmp_path / "out"),
        datetime(2024, 1, 1),
    )
    written_ids_df = read_archives(spark, str(tmp_path / "out")).select(
        page_id_of("record_id")
    )
    assert sorted(row[0] for row in written_ids_df.collect()) == list(range(200))
