"""Personal data by weak supervision, in DataFrame functions only.

Patterns propose spans: e-mail and IP addresses, card and phone numbers, and looser
ones such as local phone numbers and names after a title. Three labelers vote on each
span, yes, no or not at all: the format's own rules, word lists of what such data looks
like, and the words before it. How far each labeler can be trusted isn't known, so
expectation-maximisation estimates it from how they agree over the whole corpus, and
gives each span a probability. A logistic regression trained on these judges the spans.

Spans that fully meet the rules of the first four kinds are always reported. Null and
empty texts have no spans. Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.llm.learning import fit_logistic
from ornispark.llm.matching import matches
from ornispark.sources.tables import read_table, shared_dir


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    pattern: proposes spans, whose text must hold `needs`; valid: the format's rules.
    likely, unlikely: patterns of the value for the word-list labeler.
    fixed: spans that meet the rules are always reported.
    """

    name: str
    pattern: str
    needs: str
    likely: str
    unlikely: str
    fixed: bool = True


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|ch|at|eu)$", r"(?i)(^|[.@])(noreply|no-reply|localhost|invalid)\b"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"^([1-9][0-9]|1[0-9][0-9]|2[0-4][0-9])\.[0-9]+\.", r"^(0|127|255)\.|^[0-9]\.[0-9]\.[0-9]\.[0-9]$"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", "", r"^(4|5[1-5]|3[47]|6011|65|2[2-7])", r"^(0|1[^8])"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+0"),
    Kind("local_phone", r"(?<![0-9+)(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9.-])", "", r"^\(?[2-9]", r"^\(?[01]", False),
    Kind("hidden_email", r"(?i)(?<![a-z0-9._+-])[a-z0-9._+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?[\[(]dot[\])] ?[a-z0-9-]++|\.[a-z]{2,}+)++", "", r"(?i)(com|org|net|edu|de|fr|es)$", r"(?i)example", False),
    Kind("name", r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Madame|Monsieur)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?", "",
         r"(?i) (john|mary|anna|james|robert|maria|jean|marie|pierre|hans|peter|jose|carmen|juan|michael|david|sarah|thomas|paul)\b", r"(?i) (president|minister|king|queen)\b", False),
)
FIXED = [kind.name for kind in KINDS if kind.fixed]
PERSONAL_WORDS = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|pay|address|host|login|reach|write to|kontakt|anruf|appel|llam|tarjeta|carte)"
OTHER_WORDS = r"(?i)(version|release|build|isbn|section|chapter|figure|order|invoice|article|part no|serial)"
VOTES = ("format", "words", "context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits' weighted sum is a multiple of ten: from the right, every second digit counts double."""
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("odd")), lambda state, digit: F.struct(
        (state["sum"] + F.when(state["odd"] == 1, F.element_at(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), digit.cast("int") + 1)).otherwise(digit.cast("int"))).alias("sum"),
        (1 - state["odd"]).alias("odd")), lambda state: state["sum"])
    return total % 10 == 0


def _is_valid(kind: Kind, value: Column) -> Column:
    count = F.char_length(_digits(value))
    if kind.name == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind.name == "card":
        return F.when(count.between(13, 19), _passes_luhn(_digits(value))).otherwise(False)
    return count.between(9, 15) if kind.name == "phone" else F.lit(True)


def _candidates(kind: Kind) -> Column:
    """The kind's proposed spans with the three votes: 1 for yes, -1 for no, 0 for none."""
    def judged(match: Column) -> Column:
        vote = lambda yes, no: F.when(no, -1).when(yes, 1).otherwise(0)
        valid = _is_valid(kind, match["value"])
        return F.struct(F.lit(kind.name).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                        F.when(valid, 1 if kind.fixed else 0).otherwise(-1).alias("format"),
                        vote(match["value"].rlike(kind.likely), match["value"].rlike(kind.unlikely)).alias("words"),
                        vote(match["before"].rlike(PERSONAL_WORDS), match["before"].rlike(OTHER_WORDS)).alias("context"))

    found = F.transform(matches(F.col("text"), kind.pattern), judged)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,format:int,words:int,context:int>>")
    return F.when(F.col("text").contains(kind.needs), found).otherwise(none) if kind.needs else F.coalesce(found, none)


def agreement(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 60) -> list[float]:
    """The probability that spans with each pattern of votes are personal data, by expectation-maximisation.

    Labelers vote independently of each other, given the truth. The estimate starts from the mean of the votes.
    """
    votes, counts = np.array([p for p, _ in patterns]), np.array([n for _, n in patterns], float)
    truth = np.clip(0.5 + 0.4 * votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ truth + 1) / (counts @ (1 - truth) + 1)) * np.ones(len(votes))
        for labeler in votes.T:
            for vote in (-1, 0, 1):
                own = labeler == vote
                yes, no = counts[own] @ truth[own] + 1, counts[own] @ (1 - truth[own]) + 1
                odds[own] += np.log(yes / (counts @ truth + 3)) - np.log(no / (counts @ (1 - truth) + 3))
        truth = 1 / (1 + np.exp(-np.clip(odds, -20, 20)))
    return truth.tolist()


def _features(kind: str, votes: tuple[int, ...]) -> list[float]:
    return [*(float(kind == k.name) for k in KINDS), *(float(v == value) for v in votes for value in (-1, 1))]


def span_classifier(spans: DataFrame) -> Column:
    """Trains the final classifier on all proposed spans; returns the log-odds of a span `x` as SQL over its votes.

    Only the number of spans of each kind and pattern of votes is gathered, 189 rows at most.
    """
    counted = spans.groupBy("kind", *VOTES).count().collect()
    if not counted:
        return lambda span: F.lit(0.0)
    by_votes: dict[tuple[int, ...], int] = {}
    for row in counted:
        by_votes[row[1:4]] = by_votes.get(row[1:4], 0) + row["count"]
    truth = dict(zip(by_votes, agreement(list(by_votes.items()))))
    weights = fit_logistic(np.array([_features(row["kind"], row[1:4]) for row in counted]), np.array([truth[row[1:4]] for row in counted]),
                           counts=np.array([row["count"] for row in counted], float)).tolist()

    def log_odds(span: Column) -> Column:
        terms = [(span["kind"] == kind.name, w) for kind, w in zip(KINDS, weights)]
        terms += [(span[vote] == value, w) for (vote, value), w in zip([(v, x) for v in VOTES for x in (-1, 1)], weights[len(KINDS):])]
        return sum((F.when(condition, w).otherwise(0.0) for condition, w in terms), F.lit(weights[-1]))

    return log_odds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document: spans of (kind, start, end, fixed), by kind, then start.

    `fixed` spans meet all rules of their kind; the classifier added the others.
    """
    shared_dir(docs.sparkSession)
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", *[_candidates(kind).alias(kind.name) for kind in KINDS]).checkpoint()
    every = F.concat(*[F.col(kind.name) for kind in KINDS])
    log_odds = span_classifier(found.where(F.size(every) > 0).select(F.explode(every).alias("span")).select("span.*"))

    fixed = F.filter(F.concat(*map(F.col, FIXED)), lambda span: span["format"] == 1)
    overlaps = lambda span, fixed: F.exists(fixed, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    named = found.select("doc_id", every.alias("every"), fixed.alias("fixed"))
    sure = lambda span: span["kind"].isin(FIXED) & (span["format"] == 1)
    kept = F.filter("every", lambda span: sure(span) | ((log_odds(span) > 0) & ~overlaps(span, F.col("fixed"))))
    return named.select("doc_id", F.transform(kept, lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), sure(span).alias("fixed"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    fixed = F.filter("spans", lambda span: span["fixed"])
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda name: F.size(F.filter(fixed, lambda span: span["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, FIXED), F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
