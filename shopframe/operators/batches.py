"""All-or-nothing batches of proposed rows, judged in batch order.

A batch is accepted only if none of its rows breaks a rule, where the rules
look at the stored tables *plus every earlier accepted batch*. That makes
the outcome a sequential fold over batches, but batches interact only
through shared keys, so the fold is resolved set-wise instead of one batch
at a time:

* every proposed row says which keys it would add (``claims``: a new order
  id, item id, customer id or e-mail) and which keys it needs to exist
  (``needs``: an order id its line refers to that is neither stored nor in
  its own batch);
* rules that do not depend on other batches are checked once, as joins
  and aggregations against the stored tables (``broken``);
* a key claimed or needed by a single batch cannot involve another batch,
  so most batches are decided straight away;
* the remaining, contested batches are settled in rounds. In each round,
  per key, the earliest batch not yet refused is found by an aggregation;
  a batch is decided once all earlier batches sharing its keys are. Each
  round decides at least the earliest open batch, and usually all batches of
  one dependency level.

The static verdicts and the contested claims and needs are computed once
and stored in ``state_dir`` (so no round reads the stored tables again), and
every round's decisions are written there before the next round starts. Each
stored step is published by a small marker file only after it is complete; a
restarted run reads the completed steps back and continues, so stopping and
restarting yields exactly the outcome of one uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED, REFUSED, OPEN = "accepted", "refused", "open"
ROUND_SCHEMA = "batch_id bigint, state string"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _round_name(n: int) -> str:
    return f"round-{n:06d}"


def completed_rounds(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of the rounds of ``state_dir`` that were stored completely, in order."""
    rounds = []
    while (folder := read_marker(spark, f"{state_dir}/{_round_name(len(rounds))}.done")) is not None:
        rounds.append(folder)
    return rounds


def _write_round(decided: DataFrame, state_dir: str, n: int) -> str:
    spark = decided.sparkSession
    return once(spark, state_dir, _round_name(n), lambda folder: decided.select("batch_id", "state").write.parquet(folder))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small completion marker holding ``text``.

    The marker is written under a temporary name and renamed into place, so a
    reader sees either no marker or a whole one.
    """
    fs, final = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish marker {path}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of the marker at ``path``, or None if there is none."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def once(spark: SparkSession, state_dir: str, name: str, build: Callable[[str], None]) -> str:
    """Run ``build(folder)`` once per ``state_dir`` and return the folder it filled.

    The folder is marked complete only after ``build`` returns, by a separate
    marker file; a run stopped half-way leaves an unmarked folder behind and
    the next run builds into a fresh one instead of reusing it.
    """
    marker = f"{state_dir}/{name}.done"
    folder = read_marker(spark, marker)
    if folder is not None:
        return folder
    folder = f"{state_dir}/{name}-{uuid.uuid4().hex[:12]}"
    build(folder)
    write_marker(spark, marker, folder)
    return folder


@dataclass
class BatchInputs:
    """The stored, contested view of a batch proposal (read back from the state folder)."""

    rows: DataFrame
    claims: DataFrame
    needs: DataFrame
    unmet: DataFrame


def stage_inputs(spark: SparkSession, rows: DataFrame, claims: DataFrame, needs: DataFrame, state_dir: str) -> BatchInputs:
    """Compute once which rows, claims and needs matter across batches, and store them.

    Static checks join the proposal with the stored tables; storing their
    outcome means no later round reads the stored tables again.
    """

    def build(folder: str) -> None:
        touches = claims.select("batch_id", "kind", "key").unionByName(needs.select("batch_id", "kind", "key"))
        # A key involves two batches exactly when its first and last batch differ.
        contested = (
            touches.groupBy("kind", "key")
            .agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last"))
            .where(F.col("_first") != F.col("_last"))
            .select("kind", "key")
        )
        marked = (
            claims.withColumn("_is_claim", F.lit(True))
            .unionByName(needs.withColumn("_is_claim", F.lit(False)))
            .join(contested.withColumn("_contested", F.lit(True)), ["kind", "key"], "left")
            .select(
                F.when(F.col("_is_claim"), F.when(F.col("_contested"), F.lit("claims")))
                .when(F.col("_contested"), F.lit("needs"))
                # A need no other batch can meet breaks its row.
                .otherwise(F.lit("unmet"))
                .alias("part"),
                "batch_id", "row_ref", "kind", "key", F.lit(None).cast("boolean").alias("broken"),
            )
            .where(F.col("part").isNotNull())
        )
        verdicts = rows.select(
            F.lit("rows").alias("part"), "batch_id", "row_ref",
            F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("key"), "broken",
        )
        verdicts.unionByName(marked).write.partitionBy("part").parquet(folder)

    folder = once(spark, state_dir, "inputs", build)
    schema = "batch_id bigint, row_ref string, kind string, key string, broken boolean, part string"

    def part(name: str, columns: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(folder).where(F.col("part") == name).select(*columns)

    ref = ["batch_id", "row_ref", "kind", "key"]
    return BatchInputs(
        part("rows", ["batch_id", "row_ref", "broken"]), part("claims", ref), part("needs", ref), part("unmet", ref)
    )


def resolve_batches(
    spark: SparkSession,
    rows: DataFrame,
    claims: DataFrame,
    needs: DataFrame,
    state_dir: str,
    on_round: Callable[[int], None] | None = None,
) -> tuple[DataFrame, BatchInputs]:
    """Decide every batch; returns ``(batch_id, accepted)`` and the staged inputs.

    ``rows``: ``(batch_id, row_ref, broken)``, one per proposed row, ``broken``
    telling whether the row breaks a rule that does not depend on other
    batches. ``claims`` and ``needs``: ``(batch_id, row_ref, kind, key)``.
    Claims repeated within a batch and needs met by the stored tables or the
    row's own batch must already be accounted for in ``broken`` or left out
    of ``needs``.

    ``on_round`` is called with each round number after that round is
    stored (used to stop a run part-way in tests).
    """
    staged = stage_inputs(spark, rows, claims, needs, state_dir)
    c_claims, c_needs = staged.claims, staged.needs
    batches = staged.rows.groupBy("batch_id").agg(F.max(F.col("broken").cast("int")).alias("_bad"))
    unmet = staged.unmet.select("batch_id").distinct()
    contested_batches = c_claims.select("batch_id").unionByName(c_needs.select("batch_id")).distinct()

    rounds = completed_rounds(spark, state_dir)
    if not rounds:
        first = (
            batches.join(unmet.withColumn("_unmet", F.lit(1)), "batch_id", "left")
            .join(contested_batches.withColumn("_contested", F.lit(1)), "batch_id", "left")
            .select(
                "batch_id",
                F.when((F.col("_bad") == 1) | F.col("_unmet").isNotNull(), F.lit(REFUSED))
                .when(F.col("_contested").isNull(), F.lit(ACCEPTED))
                .otherwise(F.lit(OPEN))
                .alias("state"),
            )
            .where(F.col("state") != OPEN)
        )
        rounds.append(_write_round(first, state_dir, 0))
        if on_round:
            on_round(0)

    def decided() -> DataFrame:
        return spark.read.schema(ROUND_SCHEMA).parquet(*rounds)

    while True:
        known = decided()
        status = batches.select("batch_id").join(known, "batch_id", "left").select(
            "batch_id", F.coalesce(F.col("state"), F.lit(OPEN)).alias("state")
        )
        open_batches = status.where(F.col("state") == OPEN).select("batch_id")
        if open_batches.isEmpty():
            break
        live = status.where(F.col("state") != REFUSED)
        earliest = (
            c_claims.join(live.select("batch_id"), "batch_id", "left_semi")
            .groupBy("kind", "key")
            .agg(F.min("batch_id").alias("_first"))
            .join(status.select(F.col("batch_id").alias("_first"), F.col("state").alias("_first_state")), "_first")
        )
        before = F.col("_first") < F.col("batch_id")
        claim_view = (
            c_claims.join(open_batches, "batch_id", "left_semi")
            .join(earliest, ["kind", "key"], "left")
            .select(
                "batch_id",
                (before & (F.col("_first_state") == ACCEPTED)).alias("_bad"),
                (before & (F.col("_first_state") == OPEN)).alias("_wait"),
            )
        )
        need_view = (
            c_needs.join(open_batches, "batch_id", "left_semi")
            .join(earliest, ["kind", "key"], "left")
            .select(
                "batch_id",
                (F.col("_first").isNull() | ~before).alias("_bad"),
                (before & (F.col("_first_state") == OPEN)).alias("_wait"),
            )
        )
        verdicts = (
            claim_view.unionByName(need_view)
            .groupBy("batch_id")
            .agg(F.max(F.col("_bad").cast("int")).alias("_bad"), F.max(F.col("_wait").cast("int")).alias("_wait"))
            .select(
                "batch_id",
                F.when(F.col("_bad") == 1, F.lit(REFUSED))
                .when(F.col("_wait") == 1, F.lit(OPEN))
                .otherwise(F.lit(ACCEPTED))
                .alias("state"),
            )
            .where(F.col("state") != OPEN)
        )
        n = len(rounds)
        rounds.append(_write_round(verdicts, state_dir, n))
        if spark.read.schema(ROUND_SCHEMA).parquet(rounds[-1]).isEmpty():
            raise RuntimeError("batch resolution made no progress")
        if on_round:
            on_round(n)

    outcome = decided().select("batch_id", (F.col("state") == ACCEPTED).alias("accepted"))
    return outcome, staged


def broken_rows(staged: BatchInputs, outcome: DataFrame) -> DataFrame:
    """``row_ref`` of every proposed row that breaks a rule, given the final outcome.

    A row breaks a rule if it is statically broken, needs a key no other
    batch offers, claims a key an earlier accepted batch added, or needs a
    key that no earlier accepted batch added. Only contested keys can involve
    another batch, so only they are looked at.
    """
    claims, needs = staged.claims, staged.needs
    accepted = outcome.where("accepted").select("batch_id")
    added = (
        claims.join(accepted, "batch_id", "left_semi")
        .groupBy("kind", "key")
        .agg(F.min("batch_id").alias("_added_by"))
    )
    static = staged.rows.where("broken").select("row_ref").unionByName(staged.unmet.select("row_ref"))
    taken = (
        claims.join(added, ["kind", "key"])
        .where(F.col("_added_by") < F.col("batch_id"))
        .select("row_ref")
    )
    met = needs.join(added, ["kind", "key"]).where(F.col("_added_by") < F.col("batch_id")).select("row_ref", "kind", "key")
    unmet = needs.join(met, ["row_ref", "kind", "key"], "left_anti").select("row_ref")
    return static.unionByName(taken).unionByName(unmet).distinct()
