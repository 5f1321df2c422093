"""Continuous payment posting with Structured Streaming.

Requests take effect in ``seq`` order per student however late they arrive. The stream keeps each
student's requests and paid amount as state, keyed by slices of the students, so a micro-batch reads its
own rows, the paid amounts in the slices they fall into and the fixed students snapshot. Earlier requests
are read only where one comes late. A request
that comes after younger ones is put in its place, and the younger ones are decided anew. A
request that turns up days late, after a finished run or twice therefore ends in the same books as
one posting of everything.

Decisions and ledger rows are appended to tables with a folder for each micro-batch, which a
repeated attempt replaces; restarts neither lose nor double anything. Since a late request can
turn an earlier acceptance round, :func:`current_decisions` and :func:`current_ledger` read the newest
revision of each row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feewise.functions.text import strip
from feewise.operators import cleaning
from feewise.operators.ledger import judged_payments, payment_candidates, post_amount
from feewise.sources.schemas import PAYMENT_REQUESTS, PAYMENTS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Students share state in this many slices. Handing a group of rows and its state to Python takes
# a hundred times as long as one request, so a group for each student would take nearly all the time.
STUDENT_SLICES = 8192
REVISION = T.StructField("revision", T.LongType())
# What posting a request depends on, in the order of post_amount's arguments after the student and ``seq``.
JUDGED = ("tenant", "key", "seq", "paid0_cents", "total_cents", "amount_cents", "ok0")
SEQ = JUDGED.index("seq")
DECISIONS = T.StructType([
    T.StructField("tenant", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("enroll_no", T.StringType()),
    T.StructField("student_enroll_no", T.StringType()), T.StructField("bill_number", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)), T.StructField("decision", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("paid_after", T.DecimalType(20, 2)),
    T.StructField("balance_after", T.DecimalType(20, 2)),
])


@dataclass
class PaymentStreamPaths:
    """Folders of one payment stream deployment."""

    requests: str
    decisions: str
    ledger: str
    checkpoints: str

    @classmethod
    def under(cls, base: str, requests: str) -> PaymentStreamPaths:
        return cls(requests, f"{base}/decisions", f"{base}/ledger", f"{base}/checkpoints")


class StudentPostings(StatefulProcessor):
    """Posts the requests of a slice of the students, each student on their own.

    Keeps all requests, and for each student the last ``seq`` and the amount paid by then. Amounts are in
    cents. Requests that name no student need no state. Rows start with the columns :data:`JUDGED`.
    """

    def __init__(self, fields: T.StructType) -> None:
        self.fields = fields
        self.result = [*fields.names, "accepted", "paid_cents"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.accounts = handle.getValueState("accounts", "students array<struct<tenant:string,key:string,last_seq:bigint,paid:bigint>>")
        self.requests = handle.getListState("requests", self.fields)

    def close(self) -> None:
        pass

    def posted(self, requests: Iterable[tuple], paid: int | None) -> Iterator[tuple[tuple, bool, int | None]]:
        """Every request of a student with whether it is accepted and what is paid after it."""
        for r in sorted(requests, key=itemgetter(SEQ)):
            _, _, _, paid0, total, amount, sound = r[:len(JUDGED)]
            paid, (accepted, after) = post_amount(paid, paid0, total, amount, sound)
            yield r, accepted, after

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        result = Row(*self.result)
        arrived: dict[tuple, dict[int, tuple]] = defaultdict(dict)
        for r in rows:
            arrived[r[:SEQ]][r[SEQ]] = tuple(r)
        stored = self.accounts.get()
        accounts = {(a[0], a[1]): (a[2], a[3]) for a in stored[0]} if stored else {}
        # A late request or a copy: start over from the student's first request.
        late = {s for s, new in arrived.items() if s in accounts and min(new) <= accounts[s][0]}
        before: dict[tuple, list[tuple]] = defaultdict(list)
        for r in self.requests.get() if late else ():
            if tuple(r[:SEQ]) in late:
                before[tuple(r[:SEQ])].append(tuple(r))
        kept: list[tuple] = []
        for student, new in arrived.items():
            old = {r[SEQ]: (accepted, after) for r, accepted, after in self.posted(before.get(student, ()), None)}
            new = [r for seq, r in new.items() if seq not in old]
            if not new:
                continue
            paid = None if student in late else accounts.get(student, (None, None))[1]
            last = None
            for r, accepted, after in self.posted([*before.get(student, ()), *new], paid):
                last = r[SEQ], after
                if old.get(r[SEQ]) != (accepted, after):
                    yield result(*r, accepted, after)
            if last[1] is not None:
                accounts[student] = last
                kept += new
        if kept:
            self.requests.appendList(kept)
            self.accounts.update(([(*student, *account) for student, account in accounts.items()],))


def _revisions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, REVISION])).parquet(path)


def start_posting(
    spark: SparkSession, students: DataFrame, paths: PaymentStreamPaths, available_now: bool = True, max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it ends once every present file is posted."""
    reader = spark.readStream.schema(PAYMENT_REQUESTS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    requests = payment_candidates(reader.parquet(paths.requests), students)
    types = {c: requests.schema[c].dataType for c in ("submitted_at", "amount")}
    # Text passes through Python as it is, times and decimals would be converted one by one.
    requests = requests.withColumns({c: F.col(c).cast("string") for c in types}).withColumn(
        "slice", F.pmod(F.xxhash64("tenant", "key", "salt"), F.lit(STUDENT_SLICES)).cast("int"))
    requests = requests.select(*JUDGED, *[c for c in requests.columns if c not in JUDGED])
    posted = T.StructType([*requests.schema.fields, T.StructField("accepted", T.BooleanType()), T.StructField("paid_cents", T.LongType())])
    decided = requests.groupBy("slice").transformWithState(StudentPostings(requests.schema), posted, "Update", "None")

    def write(batch: DataFrame, revision: int) -> None:
        path = f"{paths.decisions}/revision={revision}"
        batch = batch.withColumns({c: F.col(c).cast(kind) for c, kind in types.items()})
        judged_payments(batch).select(*DECISIONS.names).write.mode("overwrite").parquet(path)
        ledger_rows(spark.read.schema(DECISIONS).parquet(path)).write.mode("overwrite").parquet(f"{paths.ledger}/revision={revision}")

    writer = decided.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoints).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # The query takes over the session's settings when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def current_decisions(spark: SparkSession, paths: PaymentStreamPaths) -> DataFrame:
    """The newest revision of every decision."""
    newest = _revisions(spark, paths.decisions, DECISIONS).groupBy("tenant", "seq").agg(
        F.max_by(F.struct(*[c for c in DECISIONS.names if c not in ("tenant", "seq")], "revision"), "revision").alias("d"))
    return newest.select("tenant", "seq", "d.*")


def ledger_rows(decisions: DataFrame) -> DataFrame:
    """Ledger rows of decisions; a posted payment's id is its request's ``seq``.

    ``standing`` is false for a request that is rejected, which takes back a row that an
    earlier revision may hold.
    """
    return decisions.where(F.col("student_enroll_no").isNotNull()).select(
        "tenant", F.col("seq").alias("id"), F.col("student_enroll_no").alias("enroll_no"), F.col("amount").alias("fee_amount"),
        strip("bill_number").alias("bill_number"), F.col("submitted_at").alias("payment_date"),
        (F.col("decision") == cleaning.ACCEPTED).alias("standing"))


def current_ledger(spark: SparkSession, paths: PaymentStreamPaths) -> DataFrame:
    """The ledger rows that hold."""
    schema = T.StructType([*PAYMENTS.fields, T.StructField("standing", T.BooleanType())])
    newest = _revisions(spark, paths.ledger, schema).groupBy("tenant", "id").agg(
        F.max_by(F.struct(*[c for c in schema.names if c not in ("tenant", "id")]), "revision").alias("p"))
    return newest.where("p.standing").select("tenant", "id", "p.*").select(*PAYMENTS.names)


def run_backfill(spark: SparkSession, students: DataFrame, paths: PaymentStreamPaths, max_files: int | None = None) -> DataFrame:
    """Post every request file present now and return the decisions that hold."""
    # An empty revision lets a stream without requests be read too.
    none = spark.createDataFrame([], DECISIONS)
    none.write.mode("overwrite").parquet(f"{paths.decisions}/revision=-1")
    ledger_rows(none).write.mode("overwrite").parquet(f"{paths.ledger}/revision=-1")
    start_posting(spark, students, paths, max_files=max_files).awaitTermination()
    return current_decisions(spark, paths)
