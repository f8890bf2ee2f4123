"""Quota metering on made-up request logs, in batch and as a stream, against the
plain-Python fold."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pandas as pd

from quadro.streaming import usage

from . import brute

ACCOUNTS = pd.DataFrame({"email": ["free@x", "paid@x", "open@x", "odd@x"], "is_active": [0, 1, 2, 7]})
COLUMNS = ["request_id", "user_email", "endpoint", "ts", "cost"]


def log(seed: int, n: int, days: int) -> pd.DataFrame:
    """Requests about in time order; one account sends most of them."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        ts = dt.datetime(2024, 1, 30) + dt.timedelta(days=days * i / n, minutes=-draw.choice([0, 0, 0, 40, 40, 300]))
        email = draw.choice(["paid@x"] * 6 + ["free@x"] * 3 + ["open@x", "odd@x", "none@x", None])
        route = draw.choice([usage.FREE_PLAN_ROUTE] * 4 + ["/api/uf/{uf}", "/status"])
        rows.append((i, email, route, ts, draw.choice([0, 1, 1, 2, 3, 7, 50, 51])))
    return pd.DataFrame(rows, columns=COLUMNS).astype({"ts": "datetime64[us]", "cost": "int32"})


def test_only_first_requests_of_a_cost_decide(spark):
    requests = log(1, 4000, 5)
    requests["ts"] = requests.ts.dt.floor("h")     # many ties in time
    path = tempfile.mkdtemp(prefix="run-log-", dir="/tmp") + "/log.parquet"
    requests.to_parquet(path, index=False)
    df, accounts = spark.read.parquet(path), spark.createDataFrame(ACCOUNTS, "email string, is_active int")
    for daily, monthly in ((50, 300), (1, 2)):
        got = usage.meter_usage(usage.metered_requests(df.repartition(3)), accounts, daily, monthly).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(brute.meter(requests, ACCOUNTS, daily, monthly), key=repr)


def test_stream_restarts_and_forgets_ended_periods(spark):
    requests = log(2, 600, 40)
    gone = requests.index < 30
    requests.loc[gone & (requests.user_email == "free@x"), "user_email"] = "gone@x"   # silent after two days
    accounts = pd.concat([ACCOUNTS, pd.DataFrame({"email": ["gone@x"], "is_active": [0]})])
    base = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    os.makedirs(f"{base}/in")
    known = spark.createDataFrame(accounts, "email string, is_active int")
    for i, part in enumerate((requests[:300], requests[290:450], requests[450:])):   # ten requests come twice
        part.to_parquet(f"{base}/in/{i}.parquet", index=False)
        os.utime(f"{base}/in/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i:
            usage.start_metering_stream(spark, f"{base}/in", known, f"{base}/out", f"{base}/state").awaitTermination()
    got = usage.final_decisions(spark, f"{base}/out", f"{base}/state").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute.meter(brute.drop_late(requests), accounts), key=repr)
    state = spark.read.format("statestore").option("stateVarName", "account").load(f"{base}/state")
    remembered = {r.user_email for r in state.select("key.user_email").collect()}
    assert "gone@x" not in remembered and "paid@x" in remembered


class CountedState:
    """A state variable that notes each call, as every call is a round trip."""

    def __init__(self, calls, empty):
        self.calls, self.value, self.empty = calls, empty, empty

    def exists(self):
        self.calls.append("exists")
        return bool(self.value)

    def get(self):
        self.calls.append("get")
        return self.value

    def put(self, value):
        self.calls.append("put")
        self.value = value

    update = put


class CountedHandle:
    def __init__(self):
        self.calls, self.timers = [], []

    def getValueState(self, name, schema):
        return CountedState(self.calls, None)

    def getListState(self, name, schema):
        return CountedState(self.calls, [])

    def registerTimer(self, at):
        self.timers.append(at)


def test_each_account_costs_few_state_calls():
    """Requests are made up: a paid account in December."""
    handle, step = CountedHandle(), usage._metering(50, 3000)
    step.init(handle)
    columns = ["request_id", "ts_us", "cost", "endpoint", "plan"]
    at = int(dt.datetime(2023, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    decided = []
    for request in (1, 2):
        rows = pd.DataFrame([(request, at + request * 3 * 3600 * 10**6, 5, "/api/x", 1)], columns=columns)
        decided += [tuple(r) for part in step.handleInputRows(("paid@x",), iter([rows]), None) for r in part.itertuples(index=False)]
    assert decided == [(1, "paid@x", True, "2023-12", 5)]
    assert handle.timers == [int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1000]
    assert handle.calls == ["get", "put", "put"] + ["get", "get", "put", "put"]
