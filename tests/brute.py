"""Plain-Python versions of the request rules, written from their descriptions.

They process rows one at a time, in the obvious order, to check the Spark
operators, which work on whole tables at once.
"""

from __future__ import annotations

import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

_WS = "\t\n\x0b\x0c\r \x85\xa0                　"
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def strip(v: str | None) -> str | None:
    return None if v is None else v.strip(_WS)


def blank(v: str | None) -> bool:
    return v is None or strip(v) == ""


def amount(text: str | None) -> Decimal | None:
    s = strip(text)
    if s is None or not _NUMBER.fullmatch(s):
        return None
    try:
        return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def distinct(reqs: list[dict], keys=("tenant", "seq")) -> list[dict]:
    seen: dict[tuple, dict] = {}
    for r in reqs:
        if r["seq"] is None:
            continue
        seen.setdefault(tuple(r[k] for k in keys), r)
    return list(seen.values())


def post_payments(requests: list[dict], students: list[dict]) -> list[tuple]:
    accounts: dict[tuple, list] = {}
    for s in sorted(students, key=lambda s: s["id"]):
        k = (s["tenant"], s["enroll_no"].upper())
        if k not in accounts:
            accounts[k] = [s["total_fees"] or Decimal(0), s["fees"] or Decimal(0)]
    out = []
    for r in sorted(distinct(requests), key=lambda r: (r["tenant"], r["seq"])):
        a = amount(r["fee_amount"])
        acct = accounts.get((r["tenant"], (r["enroll_no"] or "").upper())) if r["enroll_no"] is not None else None
        reason = None
        if a is None:
            reason = "invalid_amount"
        elif a <= 0:
            reason = "non_positive_amount"
        elif blank(r["bill_number"]):
            reason = "missing_bill_number"
        elif acct is None:
            reason = "unknown_student"
        elif a > acct[0] - acct[1]:
            reason = "exceeds_balance"
        if reason is None:
            acct[1] += a
        paid = acct[1] if acct is not None else None
        bal = acct[0] - acct[1] if acct is not None else None
        out.append((r["tenant"], r["seq"], r["enroll_no"], a,
                    "accepted" if reason is None else "rejected", reason, paid, bal))
    return out


def is_mobile(v: str | None) -> bool:
    s = strip(v)
    return s is not None and re.fullmatch(r"[0-9]{10}", s) is not None


ENQUIRY_FIELDS = (
    "name", "father_name", "mobile_number1", "mobile_number2", "employment_status", "address",
    "pin_code", "sex", "qualification", "reason", "course_interested", "joining_plan",
    "source_info", "scheme",
)


def clean_enquiries(requests: list[dict]) -> list[tuple]:
    out = []
    for r in distinct([r for r in requests if r["action"] in ("add", "amend")]):
        if not is_mobile(r["mobile_number1"]):
            reason = "invalid_mobile1"
        elif not blank(r["mobile_number2"]) and not is_mobile(r["mobile_number2"]):
            reason = "invalid_mobile2"
        elif blank(r["name"]):
            reason = "missing_name"
        elif blank(r["course_interested"]):
            reason = "missing_course"
        else:
            reason = None
        c = {}
        for f in ENQUIRY_FIELDS:
            v = strip(r[f])
            if f in ("name", "father_name", "address", "qualification", "course_interested") and v is not None:
                v = v.upper()
            if f not in ("name", "mobile_number1", "course_interested") and blank(r[f]):
                v = "NONE"
            c[f] = v if reason is None else None
        out.append((r["tenant"], r["seq"], "accepted" if reason is None else "rejected", reason,
                    c["name"], c["father_name"], c["mobile_number2"], c["course_interested"],
                    c["reason"], "Pending" if reason is None else None))
    return out


RESERVED = {"admin", "root", "administrator", "test", "user", "guest", "system", "null", "undefined"}


def _email_error(e: str | None) -> str | None:
    if not e:
        return "email_required"
    if not re.fullmatch(r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+", e):
        return "email_invalid"
    return None


def _username_error(u: str | None) -> str | None:
    if not u:
        return "username_required"
    if len(u) < 4 or len(u) > 20:
        return "username_length"
    if not re.match(r"[a-zA-Z]", u):
        return "username_first_letter"
    if not re.fullmatch(r"[a-zA-Z0-9_]+", u):
        return "username_characters"
    if "__" in u:
        return "username_underscores"
    if u.lower() in RESERVED:
        return "username_reserved"
    return None


def screen_signups(signups: list[dict], accounts: list[dict], tenants: list[dict]) -> list[tuple]:
    taken = {a["username"].lower() for a in accounts} | {t["db_user"].lower() for t in tenants}
    out = []
    for s in sorted(distinct(signups, ("seq",)), key=lambda s: s["seq"]):
        errors = [e for e in (_email_error(s["email"]), _username_error(s["username"])) if e]
        name = s["username"].lower() if s["username"] is not None else None
        is_taken = name is not None and name in taken
        accepted = not is_taken and not errors
        if accepted:
            taken.add(name)
        out.append((s["seq"], s["username"], is_taken, [] if is_taken else errors, "accepted" if accepted else "rejected"))
    return out


LIMITS = {
    "enroll_no": 50, "course": 100, "sex": 10, "name": 100, "father_name": 100,
    "mobile_number1": 20, "mobile_number2": 20, "address1": 255, "address2": 255,
    "city": 100, "pincode": 20, "qualification": 100, "scheme": 100, "concession": 100,
    "bill_number": 50,
}
UPPER = ("course", "name", "father_name", "address1", "address2", "city", "pincode",
         "qualification", "scheme", "concession")
REQUIRED = ("course", "name")


def _money(v: str | None) -> tuple[bool, Decimal | None]:
    if blank(v):
        return True, Decimal("0.00")
    a = amount(v)
    return a is not None, a


def _date_ok(v: str | None) -> bool:
    import datetime

    if blank(v):
        return True
    s = strip(v)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        datetime.datetime.strptime(s, "%Y-%m-%d")
        return True
    except ValueError:
        return False


def clean_admissions(requests: list[dict]) -> list[tuple]:
    out = []
    for r in distinct([r for r in requests if r["action"] == "admit"]):
        t_ok, total = _money(r["total_fees"])
        n_ok, net = _money(r["net_fees"])
        text = {}
        for f in UPPER:
            v = r[f]
            text[f] = None if (f not in REQUIRED and blank(v)) else (v.upper() if v is not None else None)
        text["sex"] = None if blank(r["sex"]) else r["sex"]
        text["mobile_number1"] = strip(r["mobile_number1"])
        text["mobile_number2"] = None if blank(r["mobile_number2"]) else strip(r["mobile_number2"])
        text["enroll_no"] = None if blank(r["enroll_no"]) else strip(r["enroll_no"]).upper()
        text["bill_number"] = None if blank(r["bill_number"]) else strip(r["bill_number"]).upper()
        too_long = any(text.get(f) is not None and len(text[f]) > n for f, n in LIMITS.items())
        if not (t_ok and n_ok):
            reason = "invalid_amount"
        elif net > total:
            reason = "net_exceeds_total"
        elif not is_mobile(r["mobile_number1"]):
            reason = "invalid_mobile1"
        elif not blank(r["mobile_number2"]) and not is_mobile(r["mobile_number2"]):
            reason = "invalid_mobile2"
        elif (net < 0 or total < 0 or blank(r["name"]) or blank(r["course"])
              or not _date_ok(r["date_of_join"]) or not _date_ok(r["date_of_birth"]) or too_long):
            reason = "invalid_field"
        else:
            reason = None
        ok = reason is None
        out.append((r["tenant"], r["seq"], "accepted" if ok else "rejected", reason,
                    text["name"] if ok else None, text["course"] if ok else None,
                    text["sex"] if ok else None, text["mobile_number1"] if ok else None,
                    text["mobile_number2"] if ok else None, net if ok else None,
                    (total - net) if ok else None))
    return out


def admit_students(requests: list[dict], students: list[dict]) -> list[tuple]:
    held = {(s["tenant"], s["enroll_no"].upper()) for s in students}
    forms = {(f[0], f[1]): f for f in clean_admissions(requests)}
    out = []
    for r in sorted(distinct([r for r in requests if r["action"] == "admit"]), key=lambda r: (r["tenant"], r["seq"])):
        f = forms[(r["tenant"], r["seq"])]
        if blank(r["enroll_no"]):
            number = f"ENR-{r['submitted_at']:%Y%m%d%H%M%S}-{r['seq']}"
        else:
            number = strip(r["enroll_no"]).upper()
        k = (r["tenant"], number)
        if k in held:
            reason = "enroll_no_taken"
        else:
            reason = f[3]
        if reason is None:
            held.add(k)
        ok = reason is None
        t_ok, total = _money(r["total_fees"])
        n_ok, net = _money(r["net_fees"])
        out.append((r["tenant"], r["seq"], "accepted" if ok else "rejected", reason,
                    total if ok else None, net if ok else None, (total - net) if ok else None))
    return out


def amend_students(requests: list[dict], students: list[dict]) -> list[tuple]:
    by_key = {}
    for s in sorted(students, key=lambda s: s["id"]):
        by_key.setdefault((s["tenant"], s["enroll_no"].upper()), s)
    out = []
    for r in distinct([r for r in requests if r["action"] == "amend"]):
        k = (r["tenant"], strip(r["enroll_no"]).upper() if r["enroll_no"] is not None else None)
        s = by_key.get(k)
        t_ok, total = _money(r["total_fees"])
        paid = (s["fees"] if s and s["fees"] is not None else Decimal("0"))
        if s is None:
            reason = "unknown_student"
        elif not is_mobile(r["mobile_number1"]):
            reason = "invalid_mobile1"
        elif not blank(r["mobile_number2"]) and not is_mobile(r["mobile_number2"]):
            reason = "invalid_mobile2"
        elif not t_ok:
            reason = "invalid_amount"
        elif total < paid:
            reason = "total_below_paid"
        else:
            reason = None
        ok = reason is None
        out.append((r["tenant"], r["seq"], "accepted" if ok else "rejected", reason,
                    total if t_ok else None, (total - paid) if ok else None))
    return out


SETTABLE = ("email", "phone", "logo_path", "membership_plan", "membership_payment", "payment_status")


def upsert_settings(requests: list[dict], settings: list[dict]) -> list[tuple]:
    rows = {(s["tenant"], s["user"]): {c: s[c] for c in SETTABLE} for s in settings}
    for r in sorted(distinct([r for r in requests if r["action"] == "settings"], ("seq",)), key=lambda r: r["seq"]):
        cols = r["set_columns"] or []
        pay = r["membership_payment"]
        if "membership_payment" in cols and pay is not None:
            a = amount(pay)
            if a is None or a < 0:
                continue
        k = (r["tenant"], r["user"])
        if k not in rows:
            rows[k] = {"email": None, "phone": None, "logo_path": "image/default_logo.png",
                       "membership_plan": "Trial", "membership_payment": Decimal("0.00"),
                       "payment_status": "inactive"}
        for c in SETTABLE:
            if c in cols:
                rows[k][c] = amount(pay) if c == "membership_payment" and pay is not None else (
                    None if c == "membership_payment" else r[c])
    return [(t, u, v["email"], v["phone"], v["logo_path"], v["membership_plan"],
             v["membership_payment"], v["payment_status"]) for (t, u), v in rows.items()]


def _enquiry_form(r: dict) -> tuple[str | None, dict]:
    if not is_mobile(r["mobile_number1"]):
        reason = "invalid_mobile1"
    elif not blank(r["mobile_number2"]) and not is_mobile(r["mobile_number2"]):
        reason = "invalid_mobile2"
    elif blank(r["name"]):
        reason = "missing_name"
    elif blank(r["course_interested"]):
        reason = "missing_course"
    else:
        reason = None
    c = {}
    for f in ENQUIRY_FIELDS:
        v = strip(r[f])
        if f in ("name", "father_name", "address", "qualification", "course_interested") and v is not None:
            v = v.upper()
        if f not in ("name", "mobile_number1", "course_interested") and blank(r[f]):
            v = "NONE"
        c[f] = v
    return reason, c


def add_enquiries(requests: list[dict]) -> list[tuple]:
    out = []
    for r in distinct([r for r in requests if r["action"] == "add"]):
        reason, c = _enquiry_form(r)
        ok = reason is None
        out.append((r["tenant"], r["seq"], "accepted" if ok else "rejected", reason,
                    *[(c[f] if ok else None) for f in ("name", "mobile_number1", "mobile_number2",
                                                      "course_interested", "scheme")],
                    "Pending" if ok else None))
    return out


def amend_enquiries(requests: list[dict], enquiries: list[dict]) -> list[tuple]:
    known = {(e["tenant"], e["id"]) for e in enquiries}
    out = []
    for r in distinct([r for r in requests if r["action"] == "amend"]):
        s = strip(r["id"])
        eid = int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]{1,18}", s) else None
        if eid is None or (r["tenant"], eid) not in known:
            reason = "unknown_enquiry"
        else:
            reason = _enquiry_form(r)[0]
        out.append((r["tenant"], r["seq"], eid, "accepted" if reason is None else "rejected", reason))
    return out


def open_trials(signups: list[dict], accounts: list[dict], tenants: list[dict]) -> list[tuple]:
    import datetime

    by_seq = {s["seq"]: s for s in distinct(signups, ("seq",))}
    out = []
    for seq, username, taken, errors, decision in screen_signups(signups, accounts, tenants):
        ok = decision == "accepted"
        end = by_seq[seq]["submitted_at"] + datetime.timedelta(days=7)
        out.append((seq, decision, ["username_taken"] if taken else errors, f"db_{username.lower()}" if ok else None,
                    "Trial" if ok else None, Decimal("0.00") if ok else None, end if ok else None))
    return out


def apply_registry_changes(requests: list[dict], tenants: list[dict]) -> list[tuple]:
    """Registry changes one after the other; a name is taken while another row holds it."""
    rows = {t["id"]: dict(t) for t in tenants}
    reqs = distinct([r for r in requests if (r["action"] or "").startswith("registry_")], ("seq",))
    for r in sorted(reqs, key=lambda r: r["seq"]):
        act, cid = r["action"], r["config_id"]
        if act == "registry_delete":
            rows.pop(cid, None)
            continue
        pay = amount(r["membership_payment"])
        if any(not r[f] for f in ("tenant", "db_user", "membership_plan")) or pay is None or pay <= 0:
            continue
        if act == "registry_update" and cid not in rows:
            continue
        me = ("add", r["seq"]) if act == "registry_add" else cid
        if any(k != me and v["tenant"].upper() == r["tenant"].upper() for k, v in rows.items()):
            continue
        rows[me] = {"tenant": r["tenant"], "db_user": r["db_user"], "membership_plan": r["membership_plan"], "membership_payment": pay}
    return [(v["tenant"], v["db_user"], v["membership_plan"], v["membership_payment"]) for v in rows.values()]


def replay_requests(student_requests: list[dict], payment_requests: list[dict], students: list[dict], payments: list[dict]) -> tuple[list, dict]:
    """All requests one after the other: the students left with their ledger totals, and every reason."""
    held = {(s["tenant"], s["enroll_no"].upper()): dict(s) for s in students}
    ledger: dict[tuple, Decimal] = {}
    for p in payments:
        k = (p["tenant"], p["enroll_no"].upper())
        ledger[k] = ledger.get(k, Decimal(0)) + p["fee_amount"]
    forms = {r[:2]: r[3] for r in clean_admissions(student_requests)}
    events = [(r["submitted_at"], 0, r["seq"], r) for r in distinct(student_requests)]
    events += [(r["submitted_at"], 1, r["seq"], r) for r in distinct(payment_requests)]
    reasons = {}
    for at, log, seq, r in sorted(events, key=lambda e: e[:3]):
        t, no = r["tenant"], r["enroll_no"]
        if log:
            k = (t, no.upper() if no is not None else None)
            s, a = held.get(k), amount(r["fee_amount"])
            why = ("invalid_amount" if a is None else "non_positive_amount" if a <= 0 else "missing_bill_number" if blank(r["bill_number"])
                   else "unknown_student" if s is None else None)
            if why is None and a > (s["total_fees"] or 0) - (s["fees"] or 0):
                why = "exceeds_balance"
            if why is None:
                s["fees"] = (s["fees"] or 0) + a
                s["balance_fees"] = (s["total_fees"] or 0) - s["fees"]
                ledger[k] = ledger.get(k, Decimal(0)) + a
        elif r["action"] == "admit":
            name = f"ENR-{at:%Y%m%d%H%M%S}-{seq}" if blank(no) else strip(no).upper()
            k = (t, name)
            why = "enroll_no_taken" if k in held else forms[t, seq]
            if why is None:
                total, net = _money(r["total_fees"])[1], _money(r["net_fees"])[1]
                held[k] = {"tenant": t, "enroll_no": name, "total_fees": total, "fees": net, "balance_fees": total - net}
                ledger[k] = ledger.get(k, Decimal(0)) + net
        else:
            k = (t, strip(no).upper() if no is not None else None)
            s = held.get(k)
            why = "unknown_student" if s is None else None
            if why is None and r["action"] == "delete":
                del held[k]
                ledger.pop(k, None)
            elif why is None:
                ok, total = _money(r["total_fees"])
                why = ("invalid_mobile1" if not is_mobile(r["mobile_number1"])
                       else "invalid_mobile2" if not blank(r["mobile_number2"]) and not is_mobile(r["mobile_number2"])
                       else "invalid_amount" if not ok else "total_below_paid" if total < (s["fees"] or 0) else None)
                if why is None:
                    s["total_fees"], s["balance_fees"] = total, total - (s["fees"] or 0)
        reasons[log, t, seq] = why
    return [(t, s["enroll_no"], s["total_fees"], s["fees"], s["balance_fees"], ledger.get((t, k), Decimal(0)))
            for (t, k), s in held.items()], reasons


def replay_accounts(signups: list[dict], requests: list[dict], tenants: list[dict], accounts: list[dict], settings: list[dict]) -> tuple[list, dict]:
    """All sign-ups and account requests one after the other: institutes with their plans, and every reason."""
    rows = {t["id"]: (t["tenant"], t["db_user"]) for t in tenants}
    names = {a["username"].lower() for a in accounts}
    cols = (*SETTABLE, "next_renewal_date")
    held = {(s["tenant"], s["user"]): {c: s[c] for c in cols} for s in settings}
    fresh = {c: None for c in cols} | {
        "logo_path": "image/default_logo.png", "membership_plan": "Trial", "membership_payment": Decimal("0.00"), "payment_status": "inactive"}
    events = [(r["submitted_at"], 1, r["seq"], r) for r in distinct(signups, ("seq",))]
    events += [(r["submitted_at"], 2, r["seq"], r) for r in distinct(requests, ("seq",))]
    reasons = {}
    for at, log, seq, r in sorted(events, key=lambda e: e[:3]):
        why = None
        if log == 1:
            name = r["username"]
            errors = [e for e in (_email_error(r["email"]), _username_error(name)) if e]
            if name is not None and (name.lower() in names or any(u.lower() == name.lower() for _, u in rows.values())):
                why = "username_taken"
            elif errors:
                why = ",".join(errors)
            elif any(t.lower() == "db_" + name.lower() for t, _ in rows.values()):
                why = "institute_taken"
            else:
                k = ("db_" + name.lower(), name)
                rows["signup", seq] = k
                names.add(name.lower())
                held[k] = fresh | {"email": r["email"], "payment_status": "active"}
        elif r["action"] == "renew":
            k = (r["tenant"], r["user"])
            if k in held:
                monthly = r["plan"] == "monthly"
                held[k] |= {"membership_plan": "Monthly" if monthly else "Yearly", "payment_status": "active",
                            "next_renewal_date": at + timedelta(days=30 if monthly else 365)}
        elif r["action"] == "settings":
            a = amount(r["membership_payment"])
            listed = r["set_columns"] or []
            if "membership_payment" in listed and r["membership_payment"] is not None and (a is None or a < 0):
                why = "invalid_payment"
            else:
                held.setdefault((r["tenant"], r["user"]), dict(fresh)).update({c: r[c] for c in listed if c in SETTABLE})
        else:
            act, cid, pay = r["action"], r["config_id"], amount(r["membership_payment"])
            me = ("add", seq) if act == "registry_add" else cid
            if act != "registry_delete" and not all(r[f] for f in ("tenant", "db_user", "membership_plan")):
                why = "missing_field"
            elif act != "registry_delete" and (pay is None or pay <= 0):
                why = "invalid_payment"
            elif act != "registry_add" and cid not in rows:
                why = "deleted" if cid in {t["id"] for t in tenants} else "unknown_config"
            elif act == "registry_delete":
                del rows[cid]
            elif any(k != me and t.upper() == r["tenant"].upper() for k, (t, _) in rows.items()):
                why = "name_taken"
            else:
                rows[me] = k = (r["tenant"], r["db_user"])
                held.setdefault(k, dict(fresh))["membership_plan"] = r["membership_plan"]
        reasons[log, seq] = why
    return [(*k, *[held.get(k, {}).get(c) for c in ("membership_plan", "payment_status", "next_renewal_date")]) for k in rows.values()], reasons
