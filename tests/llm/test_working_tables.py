from pathlib import Path
from threading import Barrier, Event
from urllib.parse import urlsplit

from riskloom.concurrency import run_concurrently
from riskloom.llm import documents
from riskloom.llm.documents import materialize_with_cleanup, working_table


def test_concurrent_calls_restore_session_conf(spark):
    def get_conf():
        return {key: spark.conf.get(key) for key in documents._HEAVY_WRITE_CONF}

    def wait_and_check(*wait_fns):
        for wait in wait_fns:
            wait(60)
        assert get_conf() == documents._HEAVY_WRITE_CONF
        return spark.range(1)

    def run_first():
        materialize_with_cleanup(spark, lambda: wait_and_check(both_started.wait))
        first_done.set()

    def run_second():
        materialize_with_cleanup(
            spark, lambda: wait_and_check(both_started.wait, first_done.wait)
        )

    original_conf = get_conf()
    both_started = Barrier(2)
    first_done = Event()
    run_concurrently(spark, [run_first, run_second])
    assert get_conf() == original_conf != documents._HEAVY_WRITE_CONF


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    def compute():
        intermediates.append(working_table(spark.range(3)))
        return intermediates[0].filter("id > 0")

    intermediates = []
    assert materialize_with_cleanup(spark, compute).count() == 2
    assert not any(
        Path(urlsplit(uri).path).exists() for uri in intermediates[0].inputFiles()
    )
