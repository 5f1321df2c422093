"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

Regular expressions propose spans. Three labelers then vote on each proposal: its form
(check digits, lengths, ranges), a word list (known names and domains) and the words in
front of it. Nobody labels anything by hand: expectation-maximisation estimates how
reliable every labeler is from how often they agree, and a logistic regression trained on
the resulting probabilities decides on proposals that the fixed rules don't settle.

The texts are read once. What leaves them is a small table of proposals, and what reaches
the driver is one row for each pattern of votes, whose number doesn't depend on the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import count_kind, read_table, regex_spans, settled, span_text, unused_name

# Fixed rules: a match that passes its test is personal data whatever the labelers say.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "national_id", "bank_account", "person")

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A look-behind or the end of the last match (\G) keeps a long run from being tried at each character.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+().-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "bank_account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "person": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
}
# Words in front of a span that speak for its kind, and words that speak against any kind.
CUES = {
    "email": "mail|contact|write to", "ip": "ip|address|host|client", "card": "card|visa|mastercard|credit|debit",
    "phone": "phone|tel|call|mobile|fax|whatsapp", "local_phone": "phone|tel|call|mobile|fax|whatsapp",
    "national_id": "ssn|social security|national id|insurance number", "bank_account": "iban|account|bank",
    "person": "name|patient|signed|regards|dear|attn",
}
AGAINST = r"version|isbn|order|invoice no|figure|table|page|release|build|serial|part no|model"
GIVEN_NAMES = (
    "James", "Mary", "John", "Patricia", "Robert", "Jennifer", "Michael", "Linda", "David", "Elizabeth", "William",
    "Barbara", "Richard", "Susan", "Joseph", "Jessica", "Thomas", "Sarah", "Charles", "Karen", "Anna", "Peter", "Maria",
    "Juan", "Carlos", "Pierre", "Marie", "Hans", "Klaus", "Ingrid", "Wei", "Li", "Priya", "Rahul", "Amit", "Fatima",
    "Ahmed", "Mohammed", "Yuki", "Olga",
)
DOMAIN_ENDS = ("com", "org", "net", "edu", "gov", "info", "io", "co", "de", "fr", "es", "uk", "in", "eu")
LABELERS = ("form", "listed", "context")
# Right votes that each labeler is credited with before any are seen, for one wrong vote. Telling
# words in front are rare but seldom mislead.
TRUST = (9, 9, 99)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """The test that a match of a fixed rule has to pass."""
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def proposals(text: Column) -> Column:
    """Every match of every pattern, with the votes of the labelers: 1 for, -1 against, 0 none."""
    has_digit = text.rlike("[0-9]")
    maybe = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "person": None}

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    def judged(kind: str, s: Column) -> Column:
        value = s["value"]
        before = F.lower(F.substring(text, F.greatest(s["start"] - 29, F.lit(1)).cast("int"),
                                     F.least(s["start"], F.lit(30)).cast("int")))
        base = is_valid(kind, value) if kind in BASE_KINDS else F.lit(False)
        form = {
            "email": value.rlike(r"\.[A-Za-z]{2,}$"), "ip": base, "card": base, "phone": base,
            "local_phone": value.rlike(r"^\(?[2-9]"), "national_id": ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
            "bank_account": F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34), "person": value.rlike(r"\x20.+\x20"),
        }[kind]
        listed = {
            "email": F.element_at(F.split(F.lower(value), r"\."), -1).isin(*DOMAIN_ENDS),
            "person": F.exists(F.split(value, " "), lambda w: w.isin(*GIVEN_NAMES)),
        }.get(kind, F.lit(None).cast("boolean"))
        return F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), base.alias("base"),
            vote(form, ~form).alias("form"), vote(F.coalesce(listed, F.lit(False)), F.lit(False)).alias("listed"),
            vote(before.rlike(rf"\b(?:{CUES[kind]})"), before.rlike(rf"\b(?:{AGAINST})")).alias("context"))

    return F.concat(*[
        F.transform(regex_spans(text, PATTERNS[k], k, maybe.get(k, has_digit)), partial(judged, k)) for k in KINDS])


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a proposal's votes; ``weights`` holds one for each vote of a labeler."""

    intercept: float
    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        """Whether a proposal is more likely personal data than not."""
        score = F.lit(self.intercept)
        for w, value in zip(self.weights, _features(lambda name: span[name]), strict=True):
            score = score + F.lit(w) * value
        return score > 0


def _features(of) -> list[Column]:
    return [(of(name) == v).cast("double") for name in LABELERS for v in (1, -1)]


def reliabilities(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> tuple[list[float], list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns each pattern's probability of being personal data, and for every labeler the log
    odds that each of its votes adds. It starts from the sum of the votes, which also
    settles which of the two classes is which. A labeler that doesn't vote says nothing, since
    most kinds have no word list and many spans no telling words in front. Every
    labeler starts with the votes of :data:`TRUST`, so that no estimate becomes certain and a
    few votes can't turn its meaning round.
    """
    belief = [0.5 + 0.4 * max(-1, min(1, sum(votes))) for votes, _ in patterns]
    odds: list[dict[int, float]] = []
    for _ in range(rounds):
        yes = sum(n * p for (_, n), p in zip(patterns, belief, strict=True))
        no = sum(n for _, n in patterns) - yes
        odds = []
        for k in range(len(LABELERS)):
            of = {v: ((TRUST[k] if v > 0 else 1) + sum(n * p for (x, n), p in zip(patterns, belief, strict=True) if x[k] == v),
                      (TRUST[k] if v < 0 else 1) + sum(n * (1 - p) for (x, n), p in zip(patterns, belief, strict=True) if x[k] == v)) for v in (-1, 1)}
            all_yes, all_no = (sum(column) for column in zip(*of.values(), strict=True))
            odds.append({0: 0.0, **{v: log(a / all_yes) - log(b / all_no) for v, (a, b) in of.items()}})
        prior = log((yes + 1) / (no + 1))
        belief = [1 / (1 + 2.718281828459045 ** -max(-30, min(30, prior + sum(odds[k][v] for k, v in enumerate(x)))))
                  for x, _ in patterns]
    return belief, odds


def train(found: DataFrame) -> SpanClassifier:
    """Fit the span classifier on the votes in ``found`` (a column ``proposals``).

    Vote patterns are counted on the cluster; 27 of them exist at most. Without any
    proposal the classifier accepts nothing.
    """
    spark = found.sparkSession
    votes = found.select(F.explode("proposals").alias("s")).groupBy(*[F.col(f"s.{n}").alias(n) for n in LABELERS]).count()
    patterns = [(tuple(r[n] for n in LABELERS), float(r["count"])) for r in votes.collect()]
    if not patterns:
        return SpanClassifier(-1.0, (0.0,) * (2 * len(LABELERS)))
    belief, _ = reliabilities(patterns)
    rows = [(*x, float(label), n * (p if label else 1 - p) + 1e-6)
            for (x, n), p in zip(patterns, belief, strict=True) for label in (0, 1)]
    table = spark.createDataFrame(rows, [*LABELERS, "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(
        table.select("label", "weight", array_to_vector(F.array(*_features(F.col))).alias("features")))
    return SpanClassifier(model.intercept, tuple(float(w) for w in model.coefficients))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans`` of (kind, start, end, base).

    Offsets count code points and ends are exclusive. ``base`` marks what the fixed rules
    found; the rest was accepted by the trained classifier and overlaps no span of a fixed
    rule. Null and empty texts have no spans, repeated rows and ids are kept, and other
    columns of ``docs`` don't matter.
    """
    spare = unused_name(docs.select(id_col), "proposals")
    found = settled(docs.select(F.col(id_col), proposals(F.coalesce(F.col(text_col), F.lit(""))).alias(spare)))
    classifier = train(found.select(F.col(spare).alias("proposals")))
    base = F.filter(spare, lambda s: s["base"])
    more = F.filter(spare, lambda s: ~s["base"] & classifier.accepts(s) & ~F.exists(
        F.filter(spare, lambda b: b["base"]), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select(F.col(id_col), F.transform(F.concat(base, more), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and positions."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_text(base, list(KINDS)), 256).alias("base_sha256"), span_text(F.col("spans"), list(KINDS)).alias("spans"))
