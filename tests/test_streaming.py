"""Tests that streaming jobs match batch results regardless of message order, micro-batch boundaries or crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorbook.operators import skew
from tenorbook.plans.catalogue import load_reference_sql
from tenorbook.sources.book import Book
from tenorbook.sources.export_files import HEADER
from tenorbook.streaming.agreements import ErrorMonitor, ExportCleaner, RiskScorer
from tenorbook.streaming.feeds import (
    CHANGES,
    PAYMENT_FEED,
    export_line_stream,
    message_stream,
)
from tenorbook.streaming.payments import (
    ClosureAlerts,
    DailyCollections,
    DormancyWatch,
    PaymentIngest,
    RollingLateRate,
)
from tests.helpers import assert_matches_sql, book_table, rows

JOBS = {
    "stream_error_monitor": ErrorMonitor,
    "stream_risk_scores": RiskScorer,
    "stream_payment_ingest": PaymentIngest,
    "stream_daily_collections": DailyCollections,
    "stream_late_payment_rate": RollingLateRate,
    "stream_dormant_customers": DormancyWatch,
    "stream_payments_after_closure": ClosureAlerts,
}


def crash_before_checkpoint_commit(job, *streams) -> None:
    """Fail the job after it writes a micro-batch but before the checkpoint commit, so the batch is replayed."""
    original_store = job.store

    def store_and_crash(batch, batch_df):
        original_store(batch, batch_df)
        raise InterruptedError("stopped by the test")

    job.store = store_and_crash
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up(*streams)


def stream_table_third(book: Book, table: str, landing_dir: Path, batch_index: int):
    messages = pq.read_table(book.path(table))
    shuffled_indices = random.Random(0).sample(
        range(messages.num_rows), messages.num_rows
    )
    (landing_dir / table).mkdir(exist_ok=True)
    pq.write_table(
        messages.take(shuffled_indices[batch_index::3]),
        landing_dir / table / f"{batch_index}.parquet",
    )
    return message_stream(book.spark, table, str(landing_dir / table))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_messages_restarts_and_crash(
    spark, odd_book, outputs, tmp_path, name
):
    book = Book(spark, odd_book)
    job_class = JOBS[name]
    historical_payments = book.payments.filter("payment_date < '2025-07-01'")
    static_dfs = [
        historical_payments if table == "payments" else book.table(table)
        for table in job_class.static_tables
    ]
    for batch_index in range(3):
        streams = [
            stream_table_third(book, table, tmp_path, batch_index)
            for table in job_class.streams
        ]
        if batch_index == 1:
            crash_before_checkpoint_commit(job_class(outputs, *static_dfs), *streams)
        else:
            job_class(outputs, *static_dfs).catch_up(*streams)
    assert_matches_sql(
        job_class(outputs, *static_dfs).result(), odd_book, load_reference_sql(name)
    )


def test_export_files_are_processed_exactly_once_after_crash(spark, outputs, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The last line is intentionally malformed.
    content = f'{HEADER}\nA1\nA1\n"A2\n'
    (landing_dir / "first.csv").write_text(content)
    crash_before_checkpoint_commit(
        ExportCleaner(outputs), export_line_stream(spark, str(landing_dir))
    )
    (landing_dir / "second.csv").write_text(content)
    job = ExportCleaner(outputs)
    job.catch_up(export_line_stream(spark, str(landing_dir)))
    assert (
        rows(job.result(), "file_name") == [("first.csv",)] * 2 + [("second.csv",)] * 2
    )
    assert rows(job.quarantine.read(), "file_name", "line_text") == [
        ("first.csv", '"A2'),
        ("second.csv", '"A2'),
    ]


def test_dormancy_watch_flags_inactive_customer_and_clears_on_payment(
    spark, outputs, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    static_dfs = [book_table(spark, name, {}) for name in ("customers", "agreements")]
    job = DormancyWatch(
        outputs,
        *static_dfs,
        book_table(spark, "payments", {"payment_date": "2025-06-01"}),
    )
    messages = [
        ({"agreement_id": "other", "received_at": "2025-08-30"}, []),
        ({"agreement_id": "other", "received_at": "2025-08-31"}, [("C1", 91)]),
        ({"paid_at": "2025-05-01", "received_at": "2025-07-01"}, [("C1", 91)]),
        ({"paid_at": "2025-09-01", "received_at": "2025-09-01"}, []),
    ]
    query = job.start(
        message_stream(spark, PAYMENT_FEED, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for batch_index, (message, expected_dormant) in enumerate(messages):
            pq.write_table(
                book_table(spark, PAYMENT_FEED, message).toArrow(), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(landing_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
            assert rows(job.result(), "customer_id", "days_silent") == expected_dormant
    finally:
        query.stop()


def test_closure_joins_earlier_payments_when_agreement_is_no_longer_a_hot_key(
    spark, outputs, tmp_path, as_if_large
):
    feed = book_table(spark, PAYMENT_FEED, *[{"paid_at": "2025-07-20"}] * 200)
    closure = book_table(spark, CHANGES, {"status": "Closed"})
    for batch in (
        {PAYMENT_FEED: feed, CHANGES: closure.limit(0)},
        {PAYMENT_FEED: feed.limit(0), CHANGES: closure},
    ):
        for table, messages in batch.items():
            messages.write.mode("append").parquet(str(tmp_path / table))
        job = ClosureAlerts(outputs)
        job.catch_up(
            *[
                message_stream(spark, table, str(tmp_path / table))
                for table in job.streams
            ]
        )
    assert job.result().count() == 200


def test_new_hot_key_in_later_batch_is_salted(
    spark, outputs, tmp_path, as_if_large, monkeypatch
):
    detections, find_hot_keys = [], skew.find_hot_keys
    monkeypatch.setattr(
        skew,
        "find_hot_keys",
        lambda *args: detections.append(find_hot_keys(*args)) or detections[-1],
    )
    book_table(spark, CHANGES, {"status": "Closed"}).write.parquet(
        str(tmp_path / CHANGES)
    )
    uniform_payments = [
        {"payment_id": -i, "agreement_id": f"A{i}", "paid_at": "2025-07-20"}
        for i in range(50)
    ]
    hot_key_counts = []
    for payments in (uniform_payments, [{"paid_at": "2025-07-20"}] * 200):
        book_table(spark, PAYMENT_FEED, *payments).write.mode("append").parquet(
            str(tmp_path / PAYMENT_FEED)
        )
        job = ClosureAlerts(outputs)
        job.catch_up(
            *[
                message_stream(spark, table, str(tmp_path / table))
                for table in job.streams
            ]
        )
        hot_key_counts.append(max(len(hot_keys.hashes) for hot_keys in detections))
    assert (
        hot_key_counts == [0, 1]
        and max(hot_keys.salts for hot_keys in detections) >= 16
    )
    assert job.result().count() == 201


def test_missing_source_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        message_stream(spark, PAYMENT_FEED, str(tmp_path / "nowhere"))
