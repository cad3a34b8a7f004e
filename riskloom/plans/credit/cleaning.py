"""Data quality rules that reject implausible customer records."""

from __future__ import annotations

import operator
from functools import partial, reduce
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.literals import array_literal, quoted
from riskloom.scratch import scratch_scope
from riskloom.sources.customer_csv import DEFAULT_INDEX, read_customers, write_customers
from riskloom.sources.folders import Folder, VersionedOutput
from riskloom.sources.tables import CUSTOMER_HEADERS

YES, NO = 1, 2

# Keyed by rule number. A rule rejects a record only if all of its codes match.
RULES = {
    # All default flags are set, but the account is not marked as flawed.
    1: {
        "overdue": YES,
        "bad_debt": YES,
        "forced_stop": YES,
        "bounced_check": YES,
        "refused_account": YES,
        "flawed_account": NO,
    },
    # Bad debt, a stopped card and a bounced check, but the account was never refused.
    2: {
        "bad_debt": YES,
        "forced_stop": YES,
        "bounced_check": YES,
        "refused_account": NO,
    },
    # The last usage frequency band combined with the first spending band.
    3: {"use_frequency": 5, "card_spend": 1},
}


def hits(rule_no: int) -> Column:
    """Return whether the rule rejects a record. Never null, because null codes do not match."""
    matches = (F.col(name).eqNullSafe(code) for name, code in RULES[rule_no].items())
    return reduce(operator.and_, matches)


def rules_hit() -> Column:
    """Return the numbers of the rules that reject a record, in ascending order."""
    return F.array_compact(
        F.array(*(F.when(hits(rule_no), rule_no) for rule_no in RULES))
    )


def passes_all_rules() -> Column:
    return ~reduce(operator.or_, map(hits, RULES))


@scratch_scope()
def clean_file(
    spark: SparkSession, source: str, output: str | PathLike, index: str = DEFAULT_INDEX
) -> str:
    """Write one UTF-8 copy of a customer file per rule, excluding the records that rule rejects.

    Records keep their ``index``, which defaults to their original position in the file or folder.
    The three copies are published together and replace any earlier run. Returns the output folder.
    """
    customers = read_customers(spark, source, index=index)
    write = partial(write_customers, index=index)
    with VersionedOutput(Folder(spark, output)).new() as version_dir:
        outputs = {
            (version_dir / f"rule_{n}").path: customers.filter(~hits(n)) for n in RULES
        }
        run_concurrently(
            spark, (partial(write, df, path) for path, df in outputs.items())
        )
    return version_dir.path


def read_cleaned(
    spark: SparkSession, output: str | PathLike, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Read and union the latest outputs of ``clean_file``, adding a ``rule_no`` column."""
    folder = VersionedOutput(Folder(spark, output)).latest()

    def read_rule_output(rule_no: int) -> DataFrame:
        df = read_customers(spark, (folder / f"rule_{rule_no}").path, "UTF-8", index)
        return df.select(F.lit(rule_no).alias("rule_no"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(read_rule_output, n) for n in RULES)),
    )


def kept_by(cleaned: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """Deduplicate the output of ``read_cleaned``, adding the sorted rules each record passed."""
    fields = [
        quoted(name) for name in cleaned.columns if name not in ("rule_no", index)
    ]
    passed_rules = F.sort_array(F.collect_set("rule_no")).alias("kept_by")
    records = cleaned.groupBy(quoted(index), *fields).agg(passed_rules)
    return records.select(quoted(index), "kept_by", *fields)


def audit_rules(customers: DataFrame) -> DataFrame:
    """Return the customer count and ``share`` for each observed combination of rule outcomes."""
    outcomes = customers.groupBy(
        *(hits(rule_no).alias(f"hit_{rule_no}") for rule_no in RULES)
    )
    counts = outcomes.agg(F.count("*").alias("n_customers"))
    # Safe to collect into one row: three rules give at most eight combinations.
    summary = counts.agg(
        F.collect_list(F.struct("*")).alias("rows"), F.sum("n_customers").alias("n")
    )
    with_total = summary.select(F.inline("rows"), "n")
    return with_total.select(
        *counts.columns, (F.col("n_customers") / F.col("n")).alias("share")
    )


def profile_code_frequencies(records: DataFrame) -> DataFrame:
    """Count each code, including null, per column. Expects the source file's column headers."""
    features = [
        name for name, header in CUSTOMER_HEADERS.items() if header in records.columns
    ]
    headers = [CUSTOMER_HEADERS[name] for name in features]
    codes = F.array(*(F.col(header).cast("int") for header in headers))
    exploded = records.select(F.posexplode(codes).alias("column", "code"))
    counts = exploded.groupBy("column", "code").count()
    return counts.select(
        array_literal(features, "string")[F.col("column")].alias("feature"),
        array_literal(headers, "string")[F.col("column")].alias("header"),
        "code",
        F.col("count").alias("n_customers"),
    )
