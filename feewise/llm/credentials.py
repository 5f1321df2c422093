"""Search for credentials in texts by way of a trigram index.

Every rule is a regular expression. From each one a Boolean trigram query is derived: the
three-letter sequences that any match must contain. An inverted index lists the documents of every
such trigram, as bitmaps over blocks of rows. Intersecting these answers the queries, and only the
candidates are verified with the regular expression itself. Rules without mandatory trigrams scan
every text.
"""

from __future__ import annotations

import re._constants as tree
import re._parser as patterns
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import (
    count_kind, has_bit, let, masked, read_table, regex_spans, settled, span_text, unused_name, with_bitmap_places,
)

# Most alternative spellings that are followed through one pattern.
MAX_SPELLINGS = 32


@dataclass(frozen=True)
class Rule:
    """A kind of credential. ``secret_group`` must hold ``min_secret`` characters at least."""

    kind: str
    pattern: str
    secret_group: int = 0
    min_secret: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

# A query is a disjunction of conjunctions: any one of the sets must be there in full. The
# empty set holds for every text.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def _spellings(item) -> set[str] | None:
    """All lower-case strings that one parsed element matches, or None if they are too many."""
    kind, value = item
    if kind is tree.LITERAL:
        return {chr(value).lower()}
    if kind is tree.IN and all(k is tree.LITERAL for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind is tree.SUBPATTERN:
        return _sequence_spellings(value[-1])
    if kind is tree.BRANCH:
        options = [_sequence_spellings(b) for b in value[1]]
        return None if None in options else set().union(*options)
    if kind is tree.MAX_REPEAT and value[1] == 1:
        once = _sequence_spellings(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _sequence_spellings(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _spellings(item)
        if more is None or len(found) * len(more) > MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x, y in product(a, b))


def _query(items) -> Query:
    """Trigrams that every match of a parsed sequence contains."""
    query, run = ANYTHING, {""}

    def closed() -> Query:
        return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run)

    for item in items:
        more = _spellings(item)
        if more is not None and len(run) * len(more) <= MAX_SPELLINGS:
            run = {a + b for a in run for b in more}
            continue
        query, run = _both(query, closed()), {""}
        kind, value = item
        if kind is tree.SUBPATTERN:
            query = _both(query, _query(value[-1]))
        elif kind is tree.BRANCH:
            query = _both(query, frozenset().union(*[_query(b) for b in value[1]]))
        elif kind in (tree.MAX_REPEAT, tree.MIN_REPEAT, tree.POSSESSIVE_REPEAT) and value[0] > 0:
            query = _both(query, _query(value[2]))
    query = _both(query, closed())
    return ANYTHING if frozenset() in query else frozenset(q for q in query if not any(o < q for o in query))


def trigram_query(pattern: str) -> Query:
    """Boolean trigram query of a regular expression, on lower-cased texts."""
    return _query(patterns.parse(pattern))


def trigram_index(docs: DataFrame, text_col: str, block: str, bit: str, trigrams: list[str]) -> DataFrame:
    """Postings: for each of ``trigrams`` and each block of rows, a bitmap of the rows whose lower-cased text has it."""
    held = let(F.lower(text_col), lambda low: F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(low, t)))
    return docs.select(F.col(block).alias("block"), F.col(bit).alias("bit"), F.explode(held).alias("trigram")).groupBy(
        "block", "trigram").agg(F.bitmap_construct_agg("bit").alias("rows"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """For each block, ``found``: a bitmap for each rule of the rows that answer its query."""
    terms = [(kind, i, len(every), t) for kind, query in queries.items() for i, every in enumerate(sorted(query, key=sorted)) for t in every]
    needed = index.sparkSession.createDataFrame(terms, "kind string, option int, size int, trigram string")
    full = index.join(needed, "trigram").groupBy("block", "kind", "option", "size").agg(
        F.bitmap_and_agg("rows").alias("rows"), F.count(F.lit(1)).alias("present")).where(F.col("present") == F.col("size"))
    either = full.groupBy("block", "kind").agg(F.bitmap_or_agg("rows").alias("rows"))
    return either.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("kind", "rows"))).alias("found"))


def find_credentials(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, every credential as (kind, start, end, value).

    Offsets count code points, ends are exclusive, and matches of one kind don't overlap. A
    column named ``spans`` is replaced. Null and empty texts have no spans; repeated rows are
    searched one by one. The candidates, one bit for each rule and document, are written under the
    session's checkpoint folder.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) != ANYTHING}
    block, bit, found = (unused_name(docs, n) for n in ("block", "bit", "found"))
    placed = with_bitmap_places(docs, block, bit)
    index = trigram_index(placed, text_col, block, bit, sorted({t for q in queries.values() for every in q for t in every}))
    # Written first, so that Spark knows their size before it joins whole texts.
    answers = settled(candidates(index, queries)).withColumnsRenamed({"block": block, "found": found})

    def spans(rule: Rule) -> Column:
        maybe = has_bit(F.col(found)[rule.kind], F.col(bit)) if rule.kind in queries else None
        hits = regex_spans(F.col(text_col), rule.pattern, rule.kind, maybe)
        if rule.min_secret > 1:
            hits = F.filter(hits, lambda s: F.length(
                F.regexp_extract(s["value"], rule.pattern, rule.secret_group)) >= rule.min_secret)
        return hits

    return placed.join(answers, block, "left").withColumn("spans", F.concat(*[spans(r) for r in rules])).drop(block, bit, found)


def redact_credentials(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``; other columns stay."""
    found = find_credentials(docs, rules)
    return found.withColumn("text", masked(F.col("text"), F.col("spans"), mask)).select(*docs.columns)


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts and positions."""
    kinds = [r.kind for r in RULES]
    base = [r.kind for r in BASE_RULES]
    found = find_credentials(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base],
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"].isin(base)), kinds), 256).alias("base_sha256"),
        span_text(F.col("spans"), kinds).alias("spans"))
