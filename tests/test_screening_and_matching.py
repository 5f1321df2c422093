"""Mistyped enrolment numbers, refused rows and price comparison on rows made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

from feewise.operators.matching import identify_unknown_students
from feewise.operators.prices import course_price_comparison
from feewise.plans import jobs
from feewise.sources.schemas import PAYMENT_REQUESTS, STUDENT_REQUESTS, STUDENTS
from feewise.sources.screening import SCREENED_TABLES


def _rows(spark, schema, rows):
    return spark.createDataFrame([{f: None for f in schema.names} | r for r in rows], schema)


def _slips(a: str, b: str) -> int:
    """0 if equal, 1 if one slip apart, else 2."""
    if a == b:
        return 0
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + j:] for i in range(len(a) + 1) for j in (0, 1) for c in set(b)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return 1 if b in edits else 2


def test_suggestions_match_a_comparison_of_all_numbers(spark):
    rng = random.Random(3)
    numbers = ["".join(rng.choice("aAb1é") for _ in range(rng.randrange(5))) for _ in range(60)]
    held = list({n.upper(): n for n in numbers[:30]}.values())
    typed = [*numbers, f" {max(held, key=len)}", None, "  "]
    out = identify_unknown_students(
        _rows(spark, PAYMENT_REQUESTS, [{"tenant": "t", "seq": i, "enroll_no": n} for i, n in enumerate(typed)] * 2),
        _rows(spark, STUDENT_REQUESTS, []),
        _rows(spark, STUDENTS, [{"tenant": "t", "id": i, "enroll_no": n} for i, n in enumerate(held)])).collect()
    want = {}
    for i, n in enumerate(typed):
        if n is not None and n.upper() in {h.upper() for h in held}:
            continue
        short = "".join((n or "").split()).upper()
        near = [(_slips(short, h.upper()), h) for h in held] if short else []
        best = min([d for d, _ in near], default=2)
        found = [h for d, h in near if d == best < 2]
        want[i] = (best if found else None, len(found), found[0] if len(found) == 1 else None)
    assert {r.seq: (r.changes, r.candidates, r.suggested_enroll_no) for r in out} == want
    assert len(out) == len(want) and {0, 1, None} == {w[0] for w in want.values()}


def test_an_institutes_own_fees_do_not_change_its_market_fee(spark):
    for institutes in range(1, 7):
        fees = {f"t{i}": [Decimal(random.Random(i * j).randrange(1, 9)) for j in range(1, 4)] for i in range(institutes)}
        rows = [{"tenant": t, "id": i, "enroll_no": str(i), "course": course, "total_fees": f}
                for t, own in fees.items() for i, (f, course) in enumerate(zip(own, ("py", " PY ", "Py"), strict=True))]
        rows += [{"tenant": "t0", "id": 9, "course": " ", "total_fees": Decimal(5)}, {"tenant": "t0", "id": 8, "course": "PY", "total_fees": Decimal(0)}]
        out = {r.tenant: r for r in course_price_comparison(_rows(spark, STUDENTS, rows)).collect()}
        for t, own in fees.items():
            others = [float(median(f)) for o, f in fees.items() if o != t]
            r = out[t]
            assert (r.course, r.students, r.median_fee, r.other_institutes) == ("PY", 3, float(median(own)), len(others))
            assert r.market_fee == (median(others) if others else None)


def test_refused_rows_are_set_aside(spark, odd, scratch_dir):
    refused = jobs.screen_snapshots_job(spark, odd, f"{scratch_dir}/screened")
    counts = {r.source_table: r["count"] for r in refused.groupBy("source_table").count().collect()}
    assert counts
    for table in SCREENED_TABLES:
        # A table without rows has no files, so its columns must be named.
        kept, aside = (spark.read.schema("id long").parquet(f"{scratch_dir}/screened/{name}") for name in (table, f"{table}_refused"))
        assert aside.count() == counts.get(table, 0)
        assert kept.count() + aside.count() == spark.read.parquet(f"{odd}/{table}.parquet").count()
