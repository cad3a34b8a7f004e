import pytest

from riskloom import cli
from riskloom.plans.exposure.jobs import STYLE
from riskloom.plans.upkeep.ingestion import MESSAGE_KINDS, REJECTED_MESSAGES
from riskloom.plans.upkeep.tasks import Request, run_task
from riskloom.sources import tables
from tests.frames import collect_sorted_rows

ALL_TIME = ("19000101", "20991231")


def run(task_code, feeds, store, **options):
    assert run_task(
        Request(task_code, "equity_desk", *ALL_TIME), feeds, store, **options
    ).success


@pytest.mark.parametrize(
    ("code", "begin", "complaint"),
    [
        ("no_such_task", "20240101", "not a task code"),
        ("style_exposure", "20240231", "not a real date"),
        ("style_exposure", "20240701", "is after the end date"),
    ],
)
def test_invalid_request_writes_nothing(feeds, store, capsys, code, begin, complaint):
    path_args = ["--feeds", feeds.folder, "--store", store.folder.path]
    date_args = ["--begin", begin, "--end", "20240630"]
    assert (
        cli.main(["task", code, "--user", "equity_desk", *date_args, *path_args]) == 1
    )
    assert complaint in capsys.readouterr().out
    assert not store.folder.exists()


def test_refresh_loads_only_requested_market(feeds, store):
    run("refresh_quotes_hk", feeds, store)
    assert set(collect_sorted_rows(store.read(tables.QUOTES), "market")) == {("HK",)}


def test_invalid_messages_are_quarantined_once_with_reason(feeds, store):
    for _ in range(2):
        run("refresh_dividends_a", feeds, store)
    messages_df = feeds.deliveries(tables.FEED_MESSAGES).where("feed <> 'DIVIDEND_A'")
    rejected_df = store.read(REJECTED_MESSAGES)
    valid_ids = {
        row
        for kind in MESSAGE_KINDS
        for row in collect_sorted_rows(kind.valid(messages_df), "load_id")
    }
    assert collect_sorted_rows(rejected_df, "load_id") == sorted(
        set(collect_sorted_rows(messages_df, "load_id")) - valid_ids
    )
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            rejected_df.where("feed = 'dividend_a'"), "reason"
        )
    }
    assert reasons == {"no_stk_code", "bad_date", "bad_payload", "bad_cash"}


def test_cli_writes_query_result(spark, feeds, tmp_path):
    output_path = str(tmp_path / "audit")
    path_args = ["--feeds", feeds.folder, "--output", output_path]
    assert cli.main(["query", "credit_rule_audit", *path_args]) == 0
    assert spark.read.parquet(output_path).toPandas()["share"].sum() == pytest.approx(1)
