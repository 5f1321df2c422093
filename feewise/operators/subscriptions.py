"""Platform accounts: profiles, subscription classification, invoices and changes.

An institute's settings row is the one with the same tenant and ``user`` equal
to the registry's ``db_user``. Plan and status comparisons are exact, as the
application compares them in Python. Day counts floor elapsed seconds, so one
hour overdue is -1 day.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.components import component_of
from feewise.functions.dates import plus_days, whole_days_between
from feewise.functions.folding import fold_in_order
from feewise.functions.periods import ts_literal
from feewise.functions.ranking import newest_in_small_groups, position_within
from feewise.functions.text import is_empty, is_number, parse_decimal
from feewise.operators import cleaning
from feewise.operators.ledger import next_ids
from feewise.sources.schemas import ACCOUNTS, INVOICES, SETTINGS, TENANTS

DEFAULT_LOGO = "image/default_logo.png"
TRIAL_DAYS = 7
TRIAL_MAX_STUDENTS = 100
# Subscription terms by plan: (plan name, price, days of cover).
RENEWAL_TERMS = {"monthly": ("Monthly", "699.00", 30), "yearly": ("Yearly", "7999.00", 365)}


def with_settings(tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Registry rows with their own settings row (prefixed ``s_``), NULL when missing."""
    s = settings.select(
        F.col("tenant").alias("__t"), F.col("user").alias("__u"),
        *[F.col(c).alias(f"s_{c}") for c in settings.columns if c not in ("tenant",)],
        F.lit(True).alias("has_settings"),
    )
    joined = tenants.join(
        s, (tenants["tenant"] == s["__t"]) & (tenants["db_user"] == s["__u"]), "left"
    ).drop("__t", "__u")
    return joined.withColumn("has_settings", F.coalesce(F.col("has_settings"), F.lit(False)))


def account_profiles(tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings per registered institute, with defaults where there is no settings row."""
    j = with_settings(tenants, settings)
    has = F.col("has_settings")
    return j.select(
        "tenant", "db_user",
        F.when(has, F.col("s_membership_plan")).otherwise(F.lit("Trial")).alias("membership_plan"),
        F.when(has, F.col("s_membership_payment")).otherwise(F.lit(0).cast("decimal(10,2)"))
        .cast("decimal(10,2)").alias("membership_payment"),
        F.when(has, F.col("s_payment_status")).otherwise(F.lit("inactive")).alias("payment_status"),
        F.when(has & ~is_empty("s_logo_path"), F.col("s_logo_path")).otherwise(F.lit(DEFAULT_LOGO)).alias("logo_path"),
        (~has).alias("is_new_user"),
    )


def access_rule(as_of: datetime, prefix: str = "s_") -> Column:
    """Login decision: 'no_settings', 'trial_expired', 'subscription_expired' or 'allowed'."""
    now = ts_literal(as_of)
    p = prefix
    return (
        F.when(~F.col("has_settings"), F.lit("no_settings"))
        .when(
            F.coalesce(F.col(f"{p}membership_plan") == "Trial", F.lit(False))
            & F.coalesce(now > F.col(f"{p}trial_end_date"), F.lit(False)),
            F.lit("trial_expired"),
        )
        .when(
            ~F.coalesce(F.col(f"{p}payment_status") == "active", F.lit(False))
            & F.coalesce(now > F.col(f"{p}subscription_end_date"), F.lit(False)),
            F.lit("subscription_expired"),
        )
        .otherwise(F.lit("allowed"))
    )


def access_status(tenants: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Whether each registered institute's login may use the application."""
    j = with_settings(tenants, settings)
    return j.select("tenant", "db_user", access_rule(as_of).alias("access"))


def membership_status(settings: DataFrame, as_of: datetime) -> DataFrame:
    """'expired' / 'expiring_soon' / 'active' by days to renewal, or 'trial' without a renewal date."""
    now = ts_literal(as_of)
    d = whole_days_between(F.col("next_renewal_date"), now)
    trial_end = plus_days(F.coalesce(F.col("updated_at"), now), TRIAL_DAYS)
    has = F.col("next_renewal_date").isNotNull()
    return settings.select(
        "tenant", "user",
        F.when(~has, F.lit("trial")).when(d < 0, F.lit("expired"))
        .when(d <= 7, F.lit("expiring_soon")).otherwise(F.lit("active")).alias("status"),
        F.when(~has, whole_days_between(trial_end, now)).when(d < 0, F.lit(0)).otherwise(d)
        .cast("int").alias("days_remaining"),
        F.when(~has, trial_end).alias("trial_end"),
    )


def renewal_columns(as_of: datetime) -> dict[str, Column]:
    """Plan, state, period bounds and days left from a joined settings row (``s_`` columns)."""
    now = ts_literal(as_of)
    plan = F.col("s_membership_plan")
    upd = F.col("s_updated_at")
    pending = ~F.col("has_settings") | upd.isNull()
    trial = F.coalesce(plan == "Trial", F.lit(False))
    end = F.when(trial, upd).when(F.coalesce(plan == "Monthly", F.lit(False)), plus_days(upd, 30)).otherwise(
        plus_days(upd, 365)
    )
    expired = now > upd
    return {
        "plan": F.when(~pending, plan),
        "status": F.when(pending, F.lit("Pending"))
        .when(trial, F.when(expired, F.lit("Trial Expired")).otherwise(F.lit("Trial Active")))
        .otherwise(F.when(expired, F.lit("Expired")).otherwise(F.lit("Active"))),
        "period_start": F.when(~pending, F.when(trial, F.col("s_created_at")).otherwise(upd)),
        "period_end": F.when(~pending, end),
        "days_left": F.when(~pending & ~trial, whole_days_between(end, now)).cast("int"),
    }


def renewal_schedule(tenants: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """The administrator's list: plan, subscription state, period and days left."""
    cols = renewal_columns(as_of)
    return with_settings(tenants, settings).select("tenant", *[e.alias(n) for n, e in cols.items()])


def tenant_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per tenant as ``name``."""
    return df.groupBy("tenant").agg(F.count(F.lit(1)).alias(name))


def tenant_usage(tenants: DataFrame, settings: DataFrame, students: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Registered institutes with plan, payment status and their student and enquiry counts."""
    j = with_settings(tenants, settings)
    out = (
        j.join(tenant_counts(students, "student_count"), "tenant", "left")
        .join(tenant_counts(enquiries, "info_count"), "tenant", "left")
    )
    return out.select(
        "tenant", "db_user",
        F.col("s_membership_plan").alias("membership_plan"),
        F.col("s_payment_status").alias("payment_status"),
        F.coalesce("student_count", F.lit(0)).cast("long").alias("student_count"),
        F.coalesce("info_count", F.lit(0)).cast("long").alias("info_count"),
    )


def invoice_register(invoices: DataFrame, settings: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Printable invoice data for invoices whose account has settings."""
    inv = invoices if keys is None else invoices.join(keys, ["tenant", "id"], "left_semi")
    s = settings.select("tenant", "user", F.col("membership_plan").alias("current_plan"), "logo_path")
    return inv.join(s, ["tenant", "user"], "inner").select(
        "tenant", "id", "invoice_number", "current_plan", "logo_path",
        F.concat(F.col("plan_type"), F.lit(" Membership Subscription")).alias("description"),
        F.col("created_at").alias("due_date"),
        F.col("amount").alias("total"),
        F.upper("status").alias("status_label"),
    )


def invoice_history(invoices: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Each account's invoices, newest first, numbered; ``keys`` (tenant, user) narrows the accounts."""
    inv = invoices if keys is None else invoices.join(keys.select("tenant", "user"), ["tenant", "user"], "left_semi")
    return newest_in_small_groups(inv, ["tenant", "user"], "created_at", "id")


def subscription_revenue(invoices: DataFrame) -> DataFrame:
    """Successful invoices per calendar month and plan type: count, amount, institutes."""
    return (
        invoices.where(F.col("status") == "success")
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "plan_type")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
            F.count_distinct("tenant").alias("institutes"),
        )
    )


def covered_until(institutes: DataFrame, invoices: DataFrame, as_of: datetime) -> DataFrame:
    """``institutes`` (of :func:`with_settings`) with the end of the time they paid for, trials included.

    Each successful invoice covers its plan's term from the day it was made; terms never stack.
    NULL without any.
    """
    days = {plan: term[2] for plan, term in RENEWAL_TERMS.items()}
    monthly = F.coalesce(F.lower("plan_type") == "monthly", F.lit(False))
    ends = plus_days("created_at", F.when(monthly, days["monthly"]).otherwise(days["yearly"]))
    paid = invoices.where((F.col("status") == "success") & (F.col("created_at") <= ts_literal(as_of))).groupBy(
        "tenant", F.col("user").alias("db_user")).agg(F.max(ends).alias("paid_until"))
    return institutes.join(paid, ["tenant", "db_user"], "left").withColumn(
        "covered_until", F.greatest("paid_until", "s_trial_end_date"))


def unpaid_access(
    tenants: DataFrame, settings: DataFrame, invoices: DataFrame, payments: DataFrame, as_of: datetime,
) -> DataFrame:
    """Institutes that may use the platform beyond the time they paid for, or are locked out within it.

    ``payments_since`` and ``collected_since`` tell what the institute has collected from its students
    since that time ended.
    """
    now = ts_literal(as_of)
    j = covered_until(with_settings(tenants, settings), invoices, as_of).withColumn("access", access_rule(as_of))
    covered = F.coalesce(F.col("covered_until") >= now, F.lit(False))
    allowed = F.col("access") == "allowed"
    issues = j.withColumn("issue", F.when(allowed & ~covered, "unpaid_access").when(~allowed & covered, "paid_but_blocked")).where(
        F.col("issue").isNotNull()).select("tenant", "issue", "access", "covered_until")
    since = F.col("covered_until").isNull() | (F.col("payment_date") > F.col("covered_until"))
    collected = payments.where(F.col("payment_date") <= now).join(issues.select("tenant", "covered_until"), "tenant").where(
        since).groupBy("tenant").agg(F.count(F.lit(1)).alias("payments_since"), F.sum("fee_amount").alias("collected_since"))
    return issues.join(collected, "tenant", "left").select(
        "tenant", "issue", "access", "covered_until", F.coalesce("payments_since", F.lit(0)).cast("bigint").alias("payments_since"),
        F.coalesce("collected_since", F.lit(0)).cast("decimal(20,2)").alias("collected_since"))


# ---------------------------------------------------------------- changes


def _global_ids(rows: DataFrame, existing: DataFrame, name: str = "id", order: Sequence[str] = ("submitted_at", "seq")) -> DataFrame:
    """Platform-wide ids after the highest existing one, by arrival time, then ``seq``."""
    top = existing.agg(F.max("id").alias("__max_id")).withColumn("__all", F.lit(0))
    ranked = position_within(
        rows.withColumn("__all", F.lit(0)), ["__all"], [F.col(c).asc_nulls_last() for c in order], "__pos")
    return ranked.join(top, "__all", "left").withColumn(
        name, (F.coalesce(F.col("__max_id"), F.lit(0)) + F.col("__pos")).cast("long")
    ).drop("__max_id", "__pos", "__all")


def _tenant_ids(rows: DataFrame, existing: DataFrame, name: str = "id") -> DataFrame:
    return next_ids(rows, existing, name)


def opened_accounts(accepted: DataFrame, accounts: DataFrame) -> DataFrame:
    """The new accounts of accepted sign-ups."""
    return _global_ids(accepted, accounts).select("id", "username", F.col("submitted_at").alias("created_at"))


@dataclass
class Trials:
    decisions: DataFrame
    tenants: DataFrame
    accounts: DataFrame
    settings: DataFrame
    rejected: DataFrame


def open_trials(signups: DataFrame, accounts: DataFrame, tenants: DataFrame, settings: DataFrame) -> Trials:
    """Open a seven-day trial institute, account and settings row per accepted sign-up."""
    screened = cleaning.screen_signups(signups, accounts, tenants)
    return open_trials_from(screened, accounts, tenants, settings)


def open_trials_from(screened: DataFrame, accounts: DataFrame, tenants: DataFrame, settings: DataFrame) -> Trials:
    """Trial rows for the accepted rows of already screened sign-ups."""
    ok = F.col("decision") == cleaning.ACCEPTED
    trial_end = plus_days(F.col("submitted_at"), TRIAL_DAYS)
    decisions = screened.select(
        "seq", "submitted_at", "username", "email", "decision",
        F.when(F.col("taken"), F.array(F.lit("username_taken"))).otherwise(F.col("errors")).alias("errors"), "taken",
        F.when(ok, F.concat(F.lit("db_"), F.lower("username"))).alias("tenant"),
        F.when(ok, F.lit("Trial")).alias("membership_plan"),
        F.when(ok, F.lit(0).cast("decimal(10,2)")).alias("membership_payment"),
        F.when(ok, trial_end).alias("trial_end"),
    )
    acc = decisions.where(ok)
    new_tenants = _global_ids(acc, tenants).select(
        "id", "tenant", F.col("username").alias("db_user"), F.col("submitted_at").alias("created_at"),
        F.col("trial_end").alias("updated_at"), "membership_plan", "membership_payment",
    )
    new_accounts = opened_accounts(acc, accounts)
    new_settings = acc.select(
        "tenant", F.lit(1).cast("long").alias("id"), F.col("username").alias("user"), "email",
        F.lit(None).cast("string").alias("phone"), "membership_plan", "membership_payment",
        F.lit(DEFAULT_LOGO).alias("logo_path"), F.col("submitted_at").alias("trial_start_date"),
        F.col("trial_end").alias("trial_end_date"),
        F.lit(None).cast("timestamp_ntz").alias("subscription_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("subscription_end_date"),
        F.lit("active").alias("payment_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_payment_date"),
        F.lit(None).cast("timestamp_ntz").alias("next_renewal_date"),
        F.lit(TRIAL_MAX_STUDENTS).cast("int").alias("max_students"),
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
    )
    return Trials(
        decisions=decisions,
        tenants=tenants.select(*TENANTS.names).unionByName(new_tenants.select(*TENANTS.names)),
        accounts=accounts.select(*ACCOUNTS.names).unionByName(new_accounts.select(*ACCOUNTS.names)),
        settings=settings.select(*SETTINGS.names).unionByName(new_settings.select(*SETTINGS.names)),
        rejected=decisions.where(~ok),
    )


def renewal_terms(requests: DataFrame, terms: dict | None = None) -> DataFrame:
    """One row per confirmed renewal payment with its plan, price, renewal date and invoice number.

    ``plan`` exactly 'monthly' buys the monthly term; anything else the yearly one.
    Terms count from the payment time, so they never stack.
    """
    terms = terms or RENEWAL_TERMS
    m_name, m_price, m_days = terms["monthly"]
    y_name, y_price, y_days = terms["yearly"]
    r = cleaning.distinct_requests(requests.where(F.col("action") == "renew"), ("seq",))
    monthly = F.coalesce(F.col("plan") == "monthly", F.lit(False))
    return r.select(
        "seq", "submitted_at", "tenant", "user", "order_id", "payment_id",
        F.when(monthly, F.lit(m_name)).otherwise(F.lit(y_name)).alias("plan_type"),
        F.when(monthly, F.lit(m_price)).otherwise(F.lit(y_price)).cast("decimal(10,2)").alias("amount"),
        plus_days(F.col("submitted_at"), F.when(monthly, F.lit(m_days)).otherwise(F.lit(y_days))).alias("next_renewal_date"),
        F.concat(
            F.lit("INV-"), F.date_format("submitted_at", "yyyyMMdd"), F.lit("-"),
            F.upper(F.substring("payment_id", 1, 6)),
        ).alias("invoice_number"),
    )


def renewal_decisions(requests: DataFrame, settings: DataFrame, terms: dict | None = None) -> DataFrame:
    """The renewals of :func:`renewal_terms`, each with whether its account has settings."""
    known = settings.select("tenant", "user", F.lit(True).alias("settings_matched")).distinct()
    r = renewal_terms(requests, terms)
    return r.join(known, ["tenant", "user"], "left").select(
        *r.columns, F.coalesce(F.col("settings_matched"), F.lit(False)).alias("settings_matched"))


def renewed_settings(settings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Settings with the latest renewal per account applied."""
    latest = decisions.where(F.col("settings_matched")).groupBy("tenant", "user").agg(
        F.max_by(F.struct("plan_type", "amount", "submitted_at", "next_renewal_date"), "seq").alias("r")
    )
    s = settings.join(latest, ["tenant", "user"], "left")
    hit = F.col("r").isNotNull()
    return s.withColumns({
        "membership_plan": F.when(hit, F.col("r.plan_type")).otherwise(F.col("membership_plan")),
        "membership_payment": F.when(hit, F.col("r.amount")).otherwise(F.col("membership_payment")),
        "payment_status": F.when(hit, F.lit("active")).otherwise(F.col("payment_status")),
        "last_payment_date": F.when(hit, F.col("r.submitted_at")).otherwise(F.col("last_payment_date")),
        "next_renewal_date": F.when(hit, F.col("r.next_renewal_date")).otherwise(F.col("next_renewal_date")),
        "updated_at": F.when(hit, F.col("r.submitted_at")).otherwise(F.col("updated_at")),
    }).select(*SETTINGS.names)


def renewal_invoices(invoices: DataFrame, decisions: DataFrame) -> DataFrame:
    """One 'success' invoice per renewal payment, whether or not settings matched."""
    rows = decisions.select(
        "tenant", "seq", "submitted_at", "user", "order_id", "payment_id", "amount",
        F.lit("success").alias("status"), F.lower("plan_type").alias("plan_type"), "invoice_number",
        F.col("submitted_at").alias("created_at"),
    )
    return _tenant_ids(rows, invoices).select(*INVOICES.names)


@dataclass
class Renewals:
    decisions: DataFrame
    settings: DataFrame
    invoices: DataFrame


def apply_renewals(
    settings: DataFrame, invoices: DataFrame, confirmed: DataFrame, terms: dict | None = None
) -> Renewals:
    """Apply confirmed subscription payments: settings updated, one invoice appended per payment.

    ``terms`` maps 'monthly' and 'yearly' to (plan name, price, days); it defaults to
    :data:`RENEWAL_TERMS`.
    """
    d = renewal_decisions(confirmed, settings, terms)
    return Renewals(d, renewed_settings(settings, d), invoices.unionByName(renewal_invoices(invoices, d)))


@dataclass
class SettingsChange:
    decisions: DataFrame
    settings: DataFrame
    rejected: DataFrame


SETTABLE = ("email", "phone", "logo_path", "membership_plan", "membership_payment", "payment_status")


def settings_decisions(requests: DataFrame) -> DataFrame:
    """Settings changes with 'invalid_payment' for a listed payment that is not a non-negative
    number of the money type (an explicit NULL is valid and clears the value)."""
    r = cleaning.distinct_requests(requests.where(F.col("action") == "settings"), ("seq",))
    lists_payment = F.coalesce(F.array_contains("set_columns", "membership_payment"), F.lit(False))
    pay = F.col("membership_payment")
    value = parse_decimal(pay).try_cast("decimal(10,2)")
    bad = lists_payment & pay.isNotNull() & (value.isNull() | (value < 0))
    return r.withColumns({
        "reason": F.when(bad, F.lit("invalid_payment")),
        "payment_value": F.when(pay.isNotNull(), value),
    }).withColumn("decision", cleaning.decision(F.col("reason")))


def upserted_settings(settings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply accepted changes: each sets only its listed columns (NULL clears), in ``seq`` order.

    The final value of a column is the one of the last accepted change that lists
    it, so each column is one conditional ``max_by`` per account.
    """
    acc = decisions.where(F.col("decision") == cleaning.ACCEPTED)
    values = {c: F.col(c) for c in SETTABLE}
    values["membership_payment"] = F.col("payment_value")
    aggs = [F.max("seq").alias("__last_seq"), F.max_by("submitted_at", "seq").alias("__changed_at"),
            F.min("submitted_at").alias("__first_at")]
    for c in SETTABLE:
        listed = F.coalesce(F.array_contains("set_columns", c), F.lit(False))
        aggs.append(F.max_by(F.struct(values[c].alias("v")), F.when(listed, F.col("seq"))).alias(f"__{c}"))
    changes = acc.groupBy("tenant", "user").agg(*aggs)
    existing = settings.withColumn("__exists", F.lit(True))
    j = existing.join(changes, ["tenant", "user"], "full")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    defaults = {
        "membership_plan": F.lit("Trial"), "membership_payment": F.lit(0).cast("decimal(10,2)"),
        "payment_status": F.lit("inactive"), "logo_path": F.lit(DEFAULT_LOGO),
    }
    out = {}
    for c in SETTABLE:
        base = F.when(exists, F.col(c)).otherwise(defaults.get(c, F.lit(None)))
        out[c] = F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.v")).otherwise(base)
    out["membership_payment"] = out["membership_payment"].cast("decimal(10,2)")
    out["updated_at"] = F.when(F.col("__last_seq").isNotNull(), F.col("__changed_at")).otherwise(F.col("updated_at"))
    out["created_at"] = F.when(exists, F.col("created_at")).otherwise(F.col("__first_at"))
    out["trial_start_date"] = F.when(exists, F.col("trial_start_date")).otherwise(F.col("__first_at"))
    out["max_students"] = F.when(exists, F.col("max_students")).otherwise(F.lit(TRIAL_MAX_STUDENTS))
    j = j.withColumns(out)
    old = j.where(exists)
    new = _tenant_ids(
        j.where(~exists).withColumns({"seq": F.col("__last_seq"), "submitted_at": F.col("__first_at")}),
        settings,
    )
    keep = [c for c in SETTINGS.names]
    return old.select(*keep).unionByName(new.select(*keep))


def upsert_settings(settings: DataFrame, requests: DataFrame) -> SettingsChange:
    """Insert missing settings rows with defaults or update only the listed columns."""
    d = settings_decisions(requests)
    return SettingsChange(d, upserted_settings(settings, d), d.where(F.col("decision") == cleaning.REJECTED))


# ---------------------------------------------------------------- registry


@dataclass
class Registry:
    """What a group of related registry rows and requests has come to: names in use and the rows that use them."""

    names: Counter
    rows: dict[int, str]
    deleted: set[int]


def judge_registry_request(
    state: Registry | None, action: str | None, config_id: int | None, name: str | None, failure: str | None,
) -> tuple[Registry, tuple[str | None]]:
    """Reason to reject one request, or None, and the registry after it. Stored rows come first, without an action."""
    state = state or Registry(Counter(), {}, set())
    if action is None:
        state.names[name] += 1
        state.rows[config_id] = name
        return state, (None,)
    if failure is None and action != "registry_add" and config_id not in state.rows:
        failure = "deleted" if config_id in state.deleted else "unknown_config"
    own = state.rows.get(config_id) if action == "registry_update" else None
    if failure is None and action != "registry_delete" and state.names[name] > (own == name):
        failure = "name_taken"
    if failure is None:
        if action == "registry_delete":
            state.names[state.rows.pop(config_id)] -= 1
            state.deleted.add(config_id)
        else:
            state.names[name] += 1
        if action == "registry_update":
            state.names[own] -= 1
            state.rows[config_id] = name
    return state, (failure,)


def registry_forms(requests: DataFrame) -> DataFrame:
    """Distinct registry requests with the upper-cased name, the payment and the first failure of their form."""
    actions = ("registry_add", "registry_update", "registry_delete")
    r = cleaning.distinct_requests(requests.where(F.col("action").isin(*actions)), ("seq",))
    gives_form = F.col("action") != "registry_delete"
    payment = parse_decimal("membership_payment").try_cast("decimal(10,2)")
    return r.withColumns({"name": F.upper("tenant"), "payment": payment, "failure": cleaning.first_failure([
        (gives_form & (is_empty("tenant") | is_empty("db_user") | is_empty("membership_plan")), "missing_field"),
        (gives_form & (payment.isNull() | (payment <= 0)), "invalid_payment"),
    ])})


def registry_decisions(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Administrator add, update and delete requests, judged in ``seq`` order.

    Add and update need tenant, db_user and plan ('missing_field'), a positive payment
    ('invalid_payment') and a name (compared upper-cased) that no other row holds at that moment
    ('name_taken'). Update and delete need a row that exists ('unknown_config', 'deleted'). A name given
    up by a delete or a rename is free at once.

    Requests that can touch the same rows or names, also by way of others, form a group. Groups
    don't affect each other, so each is replayed by itself.
    """
    r = registry_forms(requests)
    stored = tenants.select(F.col("id").alias("config_id"), F.upper("tenant").alias("name"))
    row, name = F.concat(F.lit("row:"), F.col("config_id")), F.concat(F.lit("name:"), F.col("name"))
    renames = r.where(F.col("failure").isNull() & (F.col("action") == "registry_update")).select("config_id", "name")
    groups = component_of(stored.union(renames).where(row.isNotNull() & name.isNotNull()).select(row.alias("a"), name.alias("b")))
    node = F.when(F.col("action") == "registry_add", name).otherwise(F.coalesce(row, name))
    events = r.unionByName(stored, allowMissingColumns=True).withColumn("node", F.coalesce(node, F.lit("")))
    events = events.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    judged = fold_in_order(
        events, ["group"], ["seq"], ["action", "config_id", "name", "failure"], "reason string", judge_registry_request)
    return judged.where(F.col("action").isNotNull()).drop("node", "component", "group", "failure").withColumn(
        "decision", cleaning.decision(F.col("reason")))


def registry_after(tenants: DataFrame, decisions: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """The registry after accepted changes: the last update by ``order`` holds, deletes are final, adds appended.

    Accepted sign-ups among the decisions are appended too, with the end of their trial.
    """
    acc = decisions.where(F.col("decision") == cleaning.ACCEPTED)
    is_update = F.col("action") == "registry_update"
    changes = acc.where(F.col("action").isin("registry_update", "registry_delete")).groupBy("config_id").agg(
        F.max_by(
            F.when(is_update, F.struct("tenant", "db_user", "membership_plan", "payment", "submitted_at")),
            F.when(is_update, F.struct(*order)),
        ).alias("u"),
        F.max(F.col("action") == "registry_delete").alias("deleted"),
    )
    t = tenants.join(changes, tenants["id"] == changes["config_id"], "left").drop("config_id")
    t = t.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    hit = F.col("u").isNotNull()
    t = t.withColumns({
        "tenant": F.when(hit, F.col("u.tenant")).otherwise(F.col("tenant")),
        "db_user": F.when(hit, F.col("u.db_user")).otherwise(F.col("db_user")),
        "membership_plan": F.when(hit, F.col("u.membership_plan")).otherwise(F.col("membership_plan")),
        "membership_payment": F.when(hit, F.col("u.payment")).otherwise(F.col("membership_payment")),
        "updated_at": F.when(hit, F.col("u.submitted_at")).otherwise(F.col("updated_at")),
    }).select(*TENANTS.names)
    arrival = list(dict.fromkeys(("submitted_at", *order)))
    adds = acc.where(F.col("action").isin("registry_add", "signup")).select(
        *arrival, "tenant", "db_user", F.col("submitted_at").alias("created_at"),
        F.when(F.col("action") == "signup", plus_days("submitted_at", TRIAL_DAYS)).alias("updated_at"), "membership_plan",
        F.col("payment").alias("membership_payment"),
    )
    added = _global_ids(adds, tenants, order=arrival).select(*TENANTS.names)
    return t.unionByName(added)


@dataclass
class RegistryChange:
    decisions: DataFrame
    tenants: DataFrame
    rejected: DataFrame


def apply_registry_changes(tenants: DataFrame, changes: DataFrame) -> RegistryChange:
    """Apply administrator add, update and delete requests to the registry."""
    d = registry_decisions(changes, tenants)
    return RegistryChange(d, registry_after(tenants, d), d.where(F.col("decision") == cleaning.REJECTED))
