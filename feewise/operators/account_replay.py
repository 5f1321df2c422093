"""All sign-ups and account requests in the order they arrived, each seeing what earlier ones changed.

Whether a sign-up or a registry change is accepted depends on names in use at that moment. Requests that can
touch the same names or rows, also by way of others, form a group, and groups are replayed side by
side. Settings never decide anything, so they follow from the accepted requests: each column holds what
the last request that set it wrote.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.components import component_of
from feewise.functions.dates import plus_days
from feewise.functions.folding import fold_in_order
from feewise.operators import cleaning
from feewise.operators import subscriptions as subs
from feewise.operators.ledger import next_ids
from feewise.sources.schemas import ACCOUNTS, SETTINGS

SIGNUP_LOG, ACCOUNT_LOG = 1, 2
ORDER = ("submitted_at", "log", "seq")
REGISTRY_ACTIONS = ("registry_add", "registry_update", "registry_delete")


@dataclass
class Names:
    """Names that a group's registry rows and accounts use now; ``rows`` holds each row's institute and user."""

    institutes: Counter = field(default_factory=Counter)
    users: Counter = field(default_factory=Counter)
    accounts: set[str] = field(default_factory=set)
    rows: dict[int, tuple[str, str]] = field(default_factory=dict)
    deleted: set[int] = field(default_factory=set)

    def add(self, institute: str, user: str) -> None:
        self.institutes[institute] += 1
        self.users[user] += 1

    def remove(self, institute: str, user: str) -> None:
        self.institutes[institute] -= 1
        self.users[user] -= 1


def judge(
    state: Names | None, action: str, config_id: int | None, institute: str | None, user: str | None, failure: str | None,
) -> tuple[Names, tuple[str | None]]:
    """Reason to reject one request, or None, and the names in use after it. Stored rows come first."""
    names = state or Names()
    if action == "stored":
        names.add(institute, user)
        names.rows[config_id] = (institute, user)
        return names, (None,)
    if action == "signup":
        if user is not None and (names.users[user] > 0 or user in names.accounts):
            failure = "username_taken"
        elif failure is None and names.institutes[institute] > 0:
            failure = "institute_taken"
        if failure is None:
            names.add(institute, user)
            names.accounts.add(user)
        return names, (failure,)
    own = names.rows.get(config_id) if action != "registry_add" else None
    if failure is None and action != "registry_add" and own is None:
        failure = "deleted" if config_id in names.deleted else "unknown_config"
    if failure is None and action != "registry_delete" and names.institutes[institute] > (own is not None and own[0] == institute):
        failure = "name_taken"
    if failure is None:
        if own is not None:
            names.remove(*names.rows.pop(config_id))
        if action == "registry_delete":
            names.deleted.add(config_id)
        else:
            names.add(institute, user)
        if action == "registry_update":
            names.rows[config_id] = (institute, user)
    return names, (failure,)


def account_events(signups: DataFrame, requests: DataFrame, tenants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sign-ups, registry changes and stored registry rows with the names they touch and failures of their form."""
    s = cleaning.distinct_requests(signups, ("seq",)).withColumn("user_key", F.lower("username"))
    held = accounts.select(F.lower("username").alias("user_key"), F.lit(True).alias("held")).distinct()
    errors = cleaning.signup_errors()
    s = s.join(held, "user_key", "left").select(
        F.lit(SIGNUP_LOG).alias("log"), "seq", "submitted_at", F.lit("signup").alias("action"), "user_key",
        F.when(F.col("held"), "username_taken").when(F.size(errors) > 0, F.array_join(errors, ",")).alias("failure"),
        F.concat(F.lit("db_"), "user_key").alias("tenant"), F.col("username").alias("db_user"), "email",
        F.lit("Trial").alias("membership_plan"), F.lit(0).cast("decimal(10,2)").alias("payment"))
    r = subs.registry_forms(requests).select(
        F.lit(ACCOUNT_LOG).alias("log"), "seq", "submitted_at", "action", "config_id", F.lower("db_user").alias("user_key"),
        "failure", "tenant", "db_user", "membership_plan", "payment")
    stored = tenants.select(
        F.lit(0).alias("log"), F.lit("stored").alias("action"), F.col("id").alias("config_id"), F.lower("db_user").alias("user_key"),
        "tenant", "db_user")
    return s.unionByName(r, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True).withColumn(
        "institute_key", F.upper("tenant"))


def account_decisions(signups: DataFrame, requests: DataFrame, tenants: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row for each distinct sign-up and registry change with ``decision`` and ``reason``.

    Checks are those of :func:`open_trials` and :func:`registry_decisions`, against the names in use when
    the request arrived. A sign-up also fails if the registry holds its institute's name ('institute_taken').
    Account names stay taken when their institute is deleted.
    """
    events = account_events(signups, requests, tenants, accounts)
    row = F.concat(F.lit("row:"), "config_id")
    institute, user = F.concat(F.lit("institute:"), "institute_key"), F.concat(F.lit("user:"), "user_key")
    # What a failed form names is never touched; only a sign-up still looks up its user name.
    touched = F.array_compact(F.when(F.col("failure").isNull(), F.array(
        F.when(F.col("action") != "signup", row), institute, user)).otherwise(F.array(F.coalesce(row, user))))
    events = events.withColumn("touched", touched)
    links = events.where(F.size("touched") > 0).select(F.col("touched")[0].alias("a"), F.explode("touched").alias("b")).distinct()
    # Requests that touch nothing need not meet.
    alone = F.concat_ws(":", F.lit("alone"), "log", "seq")
    events = events.withColumn("node", F.coalesce(F.get("touched", F.lit(0)), alone)).join(component_of(links), "node", "left")
    events = events.withColumns({"group": F.coalesce("component", "node"), "stage": F.when(F.col("log") == 0, 0).otherwise(1)})
    judged = fold_in_order(
        events, ["group"], ["stage", *ORDER, "config_id"], ["action", "config_id", "institute_key", "user_key", "failure"],
        "reason string", judge)
    return judged.where(F.col("log") > 0).select(
        "log", "seq", "submitted_at", "action", "config_id", cleaning.decision(F.col("reason")).alias("decision"), "reason",
        "tenant", "db_user", "email", "membership_plan", "payment")


def all_decisions(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """``changes`` (of :func:`account_decisions`) and the decisions on settings changes and renewals.

    ``sets`` lists the settings columns that the request writes.
    """
    settings = subs.settings_decisions(requests)
    renewals = subs.renewal_terms(requests)
    text = F.lit(None).cast("string")
    is_signup = F.col("action") == "signup"
    parts = [
        changes.select(
            *ORDER, "action", "config_id", "decision", "reason", "tenant", F.col("db_user").alias("user"), "email", text.alias("phone"),
            F.when(is_signup, subs.DEFAULT_LOGO).alias("logo_path"), "membership_plan", F.col("payment").alias("membership_payment"),
            F.when(is_signup, "active").alias("payment_status"),
            F.when(is_signup, F.array(*map(F.lit, subs.SETTABLE))).otherwise(
                F.array(F.lit("membership_plan"), F.lit("membership_payment"))).alias("sets")),
        settings.select(
            "submitted_at", F.lit(ACCOUNT_LOG).alias("log"), "seq", "action", "decision", "reason", "tenant", "user", "email", "phone",
            "logo_path", "membership_plan", F.col("payment_value").alias("membership_payment"), "payment_status",
            F.col("set_columns").alias("sets")),
        renewals.select(
            "submitted_at", F.lit(ACCOUNT_LOG).alias("log"), "seq", F.lit("renew").alias("action"), F.lit(cleaning.ACCEPTED).alias("decision"),
            "tenant", "user", F.col("plan_type").alias("membership_plan"), F.col("amount").alias("membership_payment"),
            F.lit("active").alias("payment_status"), "next_renewal_date", "order_id", "payment_id", "invoice_number",
            F.array(*map(F.lit, ("membership_plan", "membership_payment", "payment_status"))).alias("sets")),
    ]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out


def registry_after(tenants: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry after all accepted sign-ups and registry changes."""
    changes = decisions.where(F.col("action").isin("signup", *REGISTRY_ACTIONS))
    return subs.registry_after(tenants, changes.withColumnsRenamed({"user": "db_user", "membership_payment": "payment"}), ORDER)


def accounts_after(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accounts with those of accepted sign-ups."""
    accepted = decisions.where((F.col("action") == "signup") & (F.col("decision") == cleaning.ACCEPTED))
    return accounts.select(*ACCOUNTS.names).unionByName(subs.opened_accounts(accepted.withColumnRenamed("user", "username"), accounts))


def settings_after(settings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Settings after all accepted requests.

    A sign-up replaces what was stored. Renewals change only settings that exist by then; every other
    request inserts them where they are missing.
    """
    place = F.struct(*ORDER)
    is_signup, is_renewal = F.col("action") == "signup", F.col("action") == "renew"
    accepted = decisions.where((F.col("decision") == cleaning.ACCEPTED) & (F.col("action") != "registry_delete")).withColumn("place", place)
    stored = settings.select("tenant", "user", F.lit(True).alias("is_stored"))
    first = accepted.where(~is_renewal).groupBy("tenant", "user").agg(
        F.min("place").alias("made"), F.max(F.when(is_signup, F.col("place"))).alias("opened"))
    accepted = accepted.join(first, ["tenant", "user"], "left").join(stored, ["tenant", "user"], "left")
    # What came before a sign-up is replaced by it.
    exists = F.col("is_stored") | (F.col("place") > F.col("made"))
    lasting = accepted.where((~is_renewal | exists) & (F.col("opened").isNull() | (F.col("place") >= F.col("opened"))))

    def last(value: Column, when: Column) -> Column:
        return F.max_by(F.struct(value.alias("v")), F.when(when, F.col("place")))

    changes = lasting.groupBy("tenant", "user").agg(
        F.min("submitted_at").alias("first_at"), F.max_by("submitted_at", "place").alias("last_at"), F.bool_or(is_signup).alias("fresh"),
        last(F.col("next_renewal_date"), is_renewal).alias("renewal"), last(F.col("submitted_at"), is_renewal).alias("paid"),
        *[last(F.col(c), F.array_contains("sets", c)).alias(f"new_{c}") for c in subs.SETTABLE])
    j = settings.withColumn("is_stored", F.lit(True)).join(changes, ["tenant", "user"], "full")
    kept = F.col("is_stored").isNotNull() & ~F.coalesce("fresh", F.lit(False))
    defaults = {
        "membership_plan": F.lit("Trial"), "membership_payment": F.lit(0).cast("decimal(10,2)"), "payment_status": F.lit("inactive"),
        "logo_path": F.lit(subs.DEFAULT_LOGO), "max_students": F.lit(subs.TRIAL_MAX_STUDENTS), "created_at": F.col("first_at"),
        "trial_start_date": F.col("first_at"), "trial_end_date": F.when(F.col("fresh"), plus_days("first_at", subs.TRIAL_DAYS)),
    }
    values = {c: F.when(kept, F.col(c)).otherwise(defaults.get(c, F.lit(None))) for c in SETTINGS.names if c not in ("tenant", "id", "user")}
    for c in subs.SETTABLE:
        values[c] = F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.v")).otherwise(values[c])
    for c, change in {"next_renewal_date": "renewal", "last_payment_date": "paid"}.items():
        values[c] = F.when(F.col(change).isNotNull(), F.col(f"{change}.v")).otherwise(values[c])
    values["updated_at"] = F.coalesce("last_at", "updated_at")
    j = j.withColumns({c: v.cast(SETTINGS[c].dataType) for c, v in values.items()})
    new = j.where(F.col("is_stored").isNull()).withColumn("submitted_at", F.col("first_at"))
    return j.where("is_stored").select(*SETTINGS.names).unionByName(next_ids(new, settings, order=("user",)).select(*SETTINGS.names))


def renewal_invoices(invoices: DataFrame, decisions: DataFrame) -> DataFrame:
    """Invoices with one for each renewal."""
    renewals = decisions.where(F.col("action") == "renew").withColumnsRenamed({"membership_plan": "plan_type", "membership_payment": "amount"})
    return invoices.unionByName(subs.renewal_invoices(invoices, renewals))


def institutes_with_plan(tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Each registered institute with plan, payment status and renewal date of its settings."""
    return subs.with_settings(tenants, settings).select(
        "tenant", "db_user", F.col("s_membership_plan").alias("membership_plan"), F.col("s_payment_status").alias("payment_status"),
        F.col("s_next_renewal_date").alias("next_renewal_date"))
