"""Sign-ups and account requests replayed in arrival order.

User names, e-mails and payments in the rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from feewise.operators import account_replay
from feewise.plans import jobs
from feewise.sources.schemas import ACCOUNT_REQUESTS, ACCOUNTS, SETTINGS, SIGNUPS, TENANTS
from tests import brute

T0 = dt.datetime(2025, 5, 1, 10)


def _rows(schema, rows):
    return [{f: None for f in schema.names} | r for r in rows]


def _check(spark, signups, requests, tenants, accounts, settings):
    want, reasons = brute.replay_accounts(signups, requests, tenants, accounts, settings)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (signups, SIGNUPS), (requests, ACCOUNT_REQUESTS), (tenants, TENANTS), (accounts, ACCOUNTS), (settings, SETTINGS))]
    d = account_replay.all_decisions(account_replay.account_decisions(*frames[:4]), frames[1])
    assert {(r.log, r.seq): r.reason for r in d.collect()} == reasons
    registry, current = account_replay.registry_after(frames[2], d), account_replay.settings_after(frames[4], d)
    assert sorted(map(tuple, account_replay.institutes_with_plan(registry, current).collect()), key=repr) == sorted(want, key=repr)
    return registry, current, reasons


def test_random_logs_match_a_serial_pass(spark):
    rng = random.Random(5)
    users = [f"User{i}" for i in range(12)] + ["user1", "x", None]

    def institute():
        return rng.choice(["db_user", "DB_USER"]) + str(rng.randrange(12))

    tenants = _rows(TENANTS, [{"id": i, "tenant": f"db_user{i}", "db_user": f"user{i}"} for i in range(4)])
    settings = _rows(SETTINGS, [{"tenant": f"db_user{i}", "id": 1, "user": f"user{i}", "membership_plan": "Yearly"} for i in range(3)])
    signups = _rows(SIGNUPS, [{"seq": i, "submitted_at": T0 + dt.timedelta(minutes=rng.randrange(90)), "email": rng.choice(["a@b.c", "a@b.c", "a"]),
                               "username": rng.choice(users)} for i in range(60)])
    requests = _rows(ACCOUNT_REQUESTS, [{
        "seq": i, "submitted_at": T0 + dt.timedelta(minutes=rng.randrange(90)),
        "action": rng.choice(["renew", "settings", "registry_add", "registry_update", "registry_delete"]), "tenant": institute(),
        "user": rng.choice(users[:8]).lower(), "db_user": rng.choice(users[:8]).lower(), "config_id": rng.randrange(6), "payment_id": "pay",
        "plan": rng.choice(["monthly", "yearly"]), "membership_plan": rng.choice(["Monthly", "Yearly", None]),
        "membership_payment": rng.choice(["5", "0", "x", None]), "payment_status": "inactive",
        "set_columns": rng.choice([["payment_status"], ["membership_plan", "membership_payment"], None])} for i in range(150)])
    _, _, reasons = _check(spark, signups + signups[::7], requests, tenants, _rows(ACCOUNTS, [{"id": 1, "username": "USER7"}]), settings)
    assert {"username_taken", "institute_taken", "name_taken", "deleted", "unknown_config"} <= set(reasons.values())


def test_a_deleted_institute_leaves_its_name_taken_and_a_trial_can_be_renewed(spark):
    at = [T0 + dt.timedelta(minutes=i) for i in range(9)]
    signups = _rows(SIGNUPS, [{"seq": 1, "submitted_at": at[1], "email": "a@b.c", "username": "Anna"},
                              {"seq": 2, "submitted_at": at[4], "email": "a@b.c", "username": "berta"}])
    requests = _rows(ACCOUNT_REQUESTS, [
        {"seq": 1, "submitted_at": at[0], "action": "renew", "tenant": "db_anna", "user": "Anna", "plan": "yearly", "payment_id": "p1"},
        {"seq": 2, "submitted_at": at[2], "action": "renew", "tenant": "db_anna", "user": "Anna", "plan": "monthly", "payment_id": "p2"},
        {"seq": 3, "submitted_at": at[3], "action": "registry_delete", "config_id": 7}])
    tenants = _rows(TENANTS, [{"id": 7, "tenant": "db_berta", "db_user": "berta"}])
    registry, current, reasons = _check(spark, signups, requests, tenants, _rows(ACCOUNTS, [{"id": 1, "username": "berta"}]), _rows(SETTINGS, []))
    assert reasons[1, 2] == "username_taken"
    assert [(r.id, r.tenant, r.updated_at) for r in registry.collect()] == [(8, "db_anna", at[1] + dt.timedelta(days=7))]
    s = current.first()
    assert (s.membership_plan, s.next_renewal_date, s.trial_end_date) == ("Monthly", at[2] + dt.timedelta(days=30), at[1] + dt.timedelta(days=7))


def test_the_tables_match_a_serial_pass(spark, sf001, odd, scratch_dir):
    for data_dir in (sf001, odd):
        want, _ = brute.replay_accounts(*(brute.rows(data_dir, t) for t in ("signups", "account_requests", "tenants", "accounts", "settings")))
        assert sorted(map(tuple, jobs.replay_accounts_job(spark, data_dir).collect()), key=repr) == sorted(want, key=repr)
    written = jobs.replay_accounts_job(spark, odd, f"{scratch_dir}/accounts")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(want, key=repr)
    renewals = {r["seq"] for r in brute.rows(odd, "account_requests") if r["action"] == "renew"}
    assert spark.read.parquet(f"{scratch_dir}/accounts/invoices").count() == len(brute.rows(odd, "invoices")) + len(renewals)
