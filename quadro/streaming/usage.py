"""Usage metering of the API request log against per-plan quotas.

A request is accepted when the units already used in its period plus its
cost stay within the plan's limit, and a rejected request consumes
nothing, so usage is a fold over each account's requests in (ts,
request_id) order, not a running sum.

Batch: only the first requests of each cost can fit a quota, so those few are
folded in order (`mapInPandas` over sorted partitions) and settle all others;
usage is then a sum by hours. No task's work grows with an account's volume.

Stream: `transformWithState` keyed by account drops repeated and late requests,
keeps the last two hours of an account's requests waiting (a later row may
still precede them in time) and decides the rest in time order. Decisions go to
an append-only Parquet sink whose checkpoint makes restarts exactly-once;
`final_decisions` adds the requests that still wait in the stream's state.
Lateness is judged per account, against its newest earlier request. A timer on
the event-time watermark decides what is left of a period and forgets the
account `FORGET_AFTER` the period's end, so state follows the active accounts.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from quadro.functions.vocab import PLAN_LABELS

DAILY_LIMIT = 50
MONTHLY_LIMIT = 3000
FREE_PLAN_ROUTE = "/api/cnpj/{cnpj}"
LATENESS_US = 2 * 3600 * 1_000_000
DAY_US = 24 * 3600 * 1_000_000
FORGET_AFTER = "3 days"   # requests that arrive up to this long after others still find their account's usage
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DECISION_SCHEMA = "request_id bigint, user_email string, accepted boolean, periodo string, uso bigint"


def metered_requests(acessos: DataFrame) -> DataFrame:
    """API requests, one row per request id (log copies dropped)."""
    return acessos.filter(F.col("endpoint").startswith("/api/")).dropDuplicates(["request_id"])


def _with_plan(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with their account's plan (NULL without an account).
    Anonymous requests get a unique join key that matches nothing, so they
    do not all land in the partition of the NULL key."""
    acc = accounts.select(F.col("email").alias("_key"), F.col("is_active").alias("plan"))
    key = F.coalesce(F.col("user_email"), F.concat(F.lit("\u0000"), F.col("request_id").cast("string")))
    return requests.withColumn("_key", key).join(acc, "_key", "left").drop("_key")


def _period(plan, ts):
    return (F.when(plan == 0, F.date_format(ts, "yyyy-MM-dd"))
            .when(plan.isin(1, 2), F.date_format(ts, "yyyy-MM")))


def _limit(plan, daily: int, monthly: int):
    """The plan's quota for a period; NULL is unlimited."""
    return (F.when(plan == 0, F.lit(daily)).when(plan == 1, F.lit(monthly))
            .cast("bigint"))


def _last_accepted():
    """Quota fold over candidates sorted by (user_email, periodo, ts,
    request_id): the last accepted request of each cost. Built as a closure so
    the executors receive it by value."""
    def fold(batches):
        key, used, last = None, 0, {}
        for pdf in batches:
            done = []
            for email, period, cost, lim, start, ts, request in pdf.itertuples(index=False):
                if (email, period) != key:
                    done += [(*key, c, *at) for c, at in last.items()]
                    key, used, last = (email, period), start, {}
                if used + cost <= lim:
                    used += cost
                    last[cost] = (ts, request)
            yield pd.DataFrame(done, columns=columns)
        if key:
            yield pd.DataFrame([(*key, c, *at) for c, at in last.items()], columns=columns)

    columns = ["user_email", "periodo", "cost", "last_ts", "last_request"]
    return fold


def _decide(rows: DataFrame, most: int) -> DataFrame:
    """Decisions for rows with (request_id, user_email, periodo, cost, lim,
    allowed, start, ts): `lim` is the period's quota (NULL: unlimited; none
    is above `most`) and `start` the usage it begins with. Adds accepted and uso.

    Usage never falls, so once a request of some cost is refused, so are all
    later ones of that cost: at most lim / cost of each can be accepted, and
    only those first ones are folded in order. The last accepted request of
    each cost then decides all others. Usage is summed within hours and carried
    from hour to hour, so a busy account spreads over many tasks."""
    account = ["user_email", "periodo"]
    in_order = Window.partitionBy(*account, "cost").orderBy("ts", "request_id")
    room = F.col("lim") - F.col("start")
    # The first filter has a fixed bound, which Spark applies before the shuffle too.
    candidates = (rows.filter(F.col("allowed") & (F.col("cost") > 0) & (F.col("cost") <= room))
                  .withColumn("_n", F.row_number().over(in_order)).filter(F.col("_n") <= most)
                  .filter(F.col("_n") * F.col("cost") <= room)
                  .repartition(*account).sortWithinPartitions(*account, "ts", "request_id")
                  .select(*account, "cost", "lim", "start", "ts", "request_id"))
    last = candidates.mapInPandas(_last_accepted(), "user_email string, periodo string, cost bigint, "
                                                    "last_ts timestamp_ntz, last_request bigint")
    in_time = F.struct("ts", "request_id") <= F.struct(F.col("last_ts").alias("ts"), F.col("last_request").alias("request_id"))
    decided = (rows.join(last, [*account, "cost"], "left")
               .withColumn("accepted", F.col("allowed") & (F.col("lim").isNull() | (F.col("cost") == 0) | F.coalesce(in_time, F.lit(False))))
               .withColumn("_hour", F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 3600)))
    hour = [*account, "_hour"]
    within = decided.withColumn("_used", F.sum(F.when(F.col("accepted"), F.col("cost")).otherwise(0)).over(
        Window.partitionBy(*hour).orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*account).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = within.groupBy(*hour).agg(F.max("_used").alias("_total")).select(
        *hour, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return within.join(before, hour).select(
        "request_id", "user_email", "accepted", "periodo", (F.col("start") + F.col("_before") + F.col("_used")).alias("uso"), "ts")


def meter_usage(requests: DataFrame, accounts: DataFrame, daily: int = DAILY_LIMIT,
                monthly: int = MONTHLY_LIMIT, keep_ts: bool = False) -> DataFrame:
    """One decision per request: (request_id, user_email, accepted, periodo,
    uso). Requests without an account, or of an unknown plan, are rejected
    with NULL period and usage."""
    r = _with_plan(requests, accounts)
    plan = F.col("plan")
    r = (r.withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("periodo", _period(plan, F.col("ts")))
         .withColumn("lim", _limit(plan, daily, monthly))
         .withColumn("allowed", F.when(plan == 0, F.col("endpoint") == FREE_PLAN_ROUTE).otherwise(F.lit(True)))
         .withColumn("start", F.lit(0).cast("bigint"))
         .withColumn("cost", F.col("cost").cast("bigint")))
    metered = _decide(r.filter(F.col("periodo").isNotNull()), max(daily, monthly))
    rejected = (r.filter(F.col("periodo").isNull())
                .select("request_id", "user_email", F.lit(False).alias("accepted"),
                        F.lit(None).cast("string").alias("periodo"), F.lit(None).cast("bigint").alias("uso"), "ts"))
    out = metered.unionByName(rejected)
    return out if keep_ts else out.drop("ts")


def account_usage(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per account: plan label, confirmation flag, latest daily and monthly
    usage and creation time, ordered by id. `decisions` must carry ts."""
    last = decisions.groupBy("user_email").agg(
        F.max_by("uso", F.struct("ts", "request_id")).alias("_last"))
    a = accounts.join(last, accounts.email == last.user_email, "left")
    plan = F.col("is_active")
    label = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in PLAN_LABELS.items() for x in (F.lit(k), F.lit(v))]), plan),
        F.concat(F.lit("Desconhecido ("), F.coalesce(plan.cast("string"), F.lit("None")), F.lit(")")))
    used = F.coalesce(F.col("_last"), F.lit(0)).cast("bigint")
    return (a.select("id", "email", label.alias("plano"),
                     F.coalesce(F.col("email_confirmed") == 1, F.lit(False)).alias("confirmado"),
                     F.when(plan == 0, used).otherwise(F.lit(0)).cast("bigint").alias("uso_diario"),
                     F.when(plan.isin(1, 2), used).otherwise(F.lit(0)).cast("bigint").alias("uso_mensal"),
                     "created_at")
            .orderBy("id"))


# ---------------------------------------------------------------- streaming

ACCOUNT_STATE = "newest_request bigint, newest_us bigint, periodo string, uso bigint, forget_ms bigint"
PENDING_STATE = "request_id bigint, ts_us bigint, cost bigint, endpoint string, plan int"


def _metering(daily: int, monthly: int, lateness_us: int = LATENESS_US, free_route: str = FREE_PLAN_ROUTE):
    """The per-account stream step, built as a closure (shipped by value)."""
    epoch = dt.date(1970, 1, 1)

    def period(plan, ts_us: int) -> tuple[str | None, int]:
        """The quota period of a request, and its end in milliseconds."""
        days = ts_us // DAY_US
        day = epoch + dt.timedelta(days=days)
        if plan in (1, 2):
            after = day.replace(year=day.year + day.month // 12, month=day.month % 12 + 1, day=1)
            return day.isoformat()[:7], (after - epoch).days * DAY_US // 1000
        return day.isoformat() if plan == 0 else None, (days + 1) * DAY_US // 1000

    def decide(email, requests, periodo, uso):
        """Decisions for requests in time order, and the usage they lead to."""
        out = []
        for request, ts_us, cost, endpoint, plan in requests:
            if not endpoint.startswith("/api/"):
                continue
            own, _ = period(plan, ts_us)
            if own is None:
                out.append((request, email, False, None, None))
                continue
            if own != periodo:
                periodo, uso = own, 0
            limit = {0: daily, 1: monthly}.get(plan, float("inf"))
            accepted = (plan != 0 or endpoint == free_route) and uso + cost <= limit
            uso += cost if accepted else 0
            out.append((request, email, accepted, own, uso))
        return out, periodo, uso

    def frames(out):
        """One frame of decisions, or none: most accounts send few requests at a time."""
        if out:
            request, email, accepted, own, uso = zip(*out)
            yield pd.DataFrame({"request_id": request, "user_email": email, "accepted": accepted, "periodo": own,
                                "uso": pd.array(uso, "Int64")})

    class Metering(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.account = handle.getValueState("account", ACCOUNT_STATE)
            self.pending = handle.getListState("pending", PENDING_STATE)

        def handleInputRows(self, key, rows, timerValues):
            known = self.account.get()
            newest, newest_us, periodo, uso, forget = known or (-1, None, None, 0, None)
            waiting = list(self.pending.get()) if known else []   # a known account has requests waiting
            columns = ("request_id", "ts_us", "cost", "endpoint", "plan")
            arrived = [r for part in rows for r in zip(*[part[c].tolist() for c in columns])]
            for request, ts_us, cost, endpoint, plan in sorted(arrived, key=lambda r: r[0]):
                if request <= newest:
                    continue
                newest = request
                if newest_us is not None and ts_us < newest_us - lateness_us:
                    continue
                newest_us = ts_us if newest_us is None else max(newest_us, ts_us)
                waiting.append((request, ts_us, cost, endpoint, None if pd.isna(plan) else int(plan)))
            waiting.sort(key=lambda r: (r[1], r[0]))
            ready = sum(r[1] <= newest_us - lateness_us for r in waiting)
            decisions, periodo, uso = decide(key[0], waiting[:ready], periodo, uso)
            self.pending.put(waiting[ready:])   # holds the newest request at least
            end = max(period(r[4], r[1])[1] for r in waiting[ready:])
            if end != forget:
                self.handle.registerTimer(end)
            self.account.update((newest, newest_us, periodo, uso, end))
            yield from frames(decisions)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            """The period is over: decide what still waits and forget the account."""
            _, _, periodo, uso, forget = self.account.get() or (None,) * 5
            if forget == expiredTimerInfo.getExpiryTimeInMs():
                yield from frames(decide(key[0], list(self.pending.get()), periodo, uso)[0])
                self.pending.clear()
                self.account.clear()

        def close(self):
            pass

    return Metering()


ACESSOS_SCHEMA = ("request_id bigint, user_email string, endpoint string, param string, nivel int, "
                  "method string, response_time_ms int, ts timestamp_ntz, cost int")


def start_metering_stream(spark: SparkSession, source_dir: str, accounts: DataFrame, sink_dir: str,
                          checkpoint_dir: str, files_per_trigger: int = 1, daily: int = DAILY_LIMIT,
                          monthly: int = MONTHLY_LIMIT, available_now: bool = True):
    """Start the metering stream over Parquet files of the request log
    landing in `source_dir` (explicit schema), writing decisions to an
    append-only Parquet sink. Returns the StreamingQuery."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    events = (spark.readStream.schema(ACESSOS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir).withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", FORGET_AFTER))
    acc = accounts.select(F.col("email").alias("user_email"), F.col("is_active").alias("plan"))
    # Without the column `ts` itself, Spark drops no rows as late: that is judged per account.
    rows = (events.join(acc, "user_email", "left")
            .select("request_id", "user_email", "endpoint", F.col("cost").cast("bigint").alias("cost"),
                    F.unix_micros("ts").alias("ts_us"), "plan"))
    out = rows.groupBy("user_email").transformWithStateInPandas(
        _metering(daily, monthly), DECISION_SCHEMA, "Append", "EventTime")
    writer = (out.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _state(spark: SparkSession, checkpoint_dir: str, variable: str) -> DataFrame:
    return (spark.read.format("statestore").option("stateVarName", variable).load(checkpoint_dir))


def final_decisions(spark: SparkSession, sink_dir: str, checkpoint_dir: str, daily: int = DAILY_LIMIT,
                    monthly: int = MONTHLY_LIMIT) -> DataFrame:
    """Decisions of a finished stream: every decided row, plus the requests that
    still wait in its state, settled in time order from the usage reached."""
    decided = spark.read.schema(DECISION_SCHEMA).parquet(sink_dir)
    usage = _state(spark, checkpoint_dir, "account").select(F.col("key.user_email").alias("_email"), "value.periodo", "value.uso")
    waiting = (_state(spark, checkpoint_dir, "pending").select("key.user_email", "list_element.*")
               .filter(F.col("endpoint").startswith("/api/")))
    plan, ts = F.col("plan"), F.timestamp_micros("ts_us").cast("timestamp_ntz")
    own = _period(plan, ts)
    rows = waiting.join(usage, F.col("user_email").eqNullSafe(F.col("_email"))).select(
        "request_id", "user_email", "cost", ts.alias("ts"), own.alias("periodo"), _limit(plan, daily, monthly).alias("lim"),
        F.when(plan == 0, F.col("endpoint") == FREE_PLAN_ROUTE).otherwise(F.lit(True)).alias("allowed"),
        F.when(own == F.col("periodo"), F.col("uso")).otherwise(0).cast("bigint").alias("start"))
    settled = _decide(rows.filter(F.col("periodo").isNotNull()), max(daily, monthly)).drop("ts")
    rejected = rows.filter(F.col("periodo").isNull()).select(
        "request_id", "user_email", F.lit(False).alias("accepted"), "periodo", F.lit(None).cast("bigint").alias("uso"))
    return decided.unionByName(settled).unionByName(rejected)
