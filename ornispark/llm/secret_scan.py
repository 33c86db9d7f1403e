"""Secret scan: finds credentials in texts and drops false alarms with a random forest, in DataFrame functions only.

Any long run of letters and digits may be a key, but also an id, a checksum or a card
number. The whole value assigned to a credential's name, of any length from four characters,
may be a password, but also a word, a number or program code. Each candidate is measured:
its length, how often it changes between letters and digits, how much of it common words
cover, how many of its letter pairs no common word has, what the document's path says, and
the words before it. A random forest trained on labelled findings decides. Its trees are applied as
column expressions, so texts are never reshuffled.

Null and empty texts have no findings. Null paths count as unremarkable. Without labelled
findings of both kinds there is no forest: the labels' own rules decide, and of the
candidates they leave open those that follow a credential's name are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ornispark.llm.learning import sample_classes
from ornispark.llm.matching import matches, replace_spans
from ornispark.sources.tables import read_table

#: Names of credentials, but not words that only begin like one (author, secretary, tokenizer).
NAME = r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth(?:ori[sz]ation|entication)?)s?(?![a-z])"
#: A credential's name with what comes before its value: `db_password: "`, `Authorization: Bearer `.
ASSIGNMENT = (r"(?<![A-Za-z0-9+/_.~-])[A-Za-z0-9+/_.~-]{0,100}?" + NAME
              + r"[A-Za-z0-9_-]{0,100}+[\"'`]?+[ \t]{0,20}+(?:=>|:=|={1,3}+|:)[ \t]{0,20}+(?:(?i:bearer|basic|token)[ \t]++)?+[\"'`]?+")
#: A quoted value ends at its closing quote, any other at white space, a tag, a quote or the next of several assignments.
QUOTED_VALUE = "|".join(rf"(?<={q})[^{q}\\\r\n]*+(?:\\.[^{q}\\\r\n]*+)*+(?<!{q})(?={q})" for q in "\"'`")
PLAIN_VALUE = r"[^\s\"'`<&,;][^\s\"'`<&,;]*+(?:(?:[&,;](?![\"']?\w+[\"']?\s*[=:])|<(?![/!A-Za-z])|[\"'`](?=\w))[^\s\"'`<&,;]*+)*+"
#: Sixteen or more characters of keys, one of the first thousand a digit.
LONG_RUN = r"(?<![A-Za-z0-9+/_~-])(?=[A-Za-z+/_.~-]{0,1000}+[0-9])(?=[A-Za-z0-9+/_.~-]{16})[A-Za-z0-9+/_~-]++(?:\.[A-Za-z0-9+/_~-]++)*+=*"
CANDIDATE = f"{ASSIGNMENT}(?:{QUOTED_VALUE}|{PLAIN_VALUE})|{LONG_RUN}"
#: Shortest value that is taken for a credential, and closing marks that don't belong to a value without quotes.
LEAST_LENGTH = 4
CLOSING = ".,;:)]}"
CREDENTIAL_NAME = NAME + r"[A-Za-z_-]*[\"']?\s*(=|:|=>|\s)\s*[\"']?$"
KNOWN_PREFIX = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|sk_live_|xox[abp]-|eyJ|AIza|-----BEGIN )"
HARMLESS_WORDS = r"(?i)(example|sample|dummy|placeholder|sha1|sha256|md5|checksum|commit|digest|uuid|isbn|version)\W*$"
HARMLESS_PATH = r"(?i)(test|example|sample|fixture|doc|vendor)"
#: Placeholders, addresses and dates; and, without quotes, program code that fetches a value.
REFERENCE = r"^(\$|\{\{|%\w+%|<)|^\w+://[^@]*$|^\d{4}-\d\d-\d\d"
CODE = r"^[A-Za-z_][\w.]*[(\[]|^(self|this|os|process|config|settings|env|args|request|options)\."
#: The most frequent words of all documents that count as the dictionary. More would add words that are rare in any
#: identifier, and lengthen the pattern that every candidate is compared with.
DICTIONARY_WORDS = 2_000
#: Labelled findings of each class and kind that the forest learns from, and tasks that share them.
TRAINING_FINDINGS = 5_000
SAMPLE_TASKS = 32
FEATURES = ["length", "transitions", "digits", "variety", "dictionary", "unusual_pairs", "symbols", "spaces", "reference", "assigned",
            "harmless_path", "credential_name", "harmless_words", "quoted"]
REPLACEMENT = "<secret>"


def common_words(texts: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more in all texts, longest first."""
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z])[a-z]{4,12}+(?![A-Za-z])"), F.lit(0))).alias("word"))
    found = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()
    return sorted((row["word"] for row in found), key=lambda word: (-len(word), word))


def any_word(dictionary: list[str]) -> str:
    """A pattern of all words, by their first letters, so that few are tried at each place."""
    by_letter: dict[str, list[str]] = {}
    for word in dictionary:
        by_letter.setdefault(word[0], []).append(word[1:])
    return "(?i)" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in sorted(by_letter.items()))


def unusual_pairs(dictionary: list[str]) -> str:
    """A pattern that matches before each two letters that stand side by side in no word of the dictionary."""
    following: dict[str, set[str]] = {}
    for word in dictionary:
        for first, second in zip(word, word[1:]):
            following.setdefault(first, set()).add(second)
    usual = "|".join(f"{first}[{''.join(sorted(seconds))}]" for first, seconds in sorted(following.items()))
    return f"(?=[a-z]{{2}})(?!{usual})" if usual else "(?=[a-z]{2})"


def located(match: Column) -> Column:
    """A match without the credential's name: start, end, value, the text before it, and whether it was assigned to the name."""
    name = F.regexp_extract(match["value"], f"^(?:{ASSIGNMENT})(?=.)", 0)
    rest = F.substr(match["value"], F.char_length(name) + 1)
    value = F.when((name == "") | name.rlike("[\"'`]$"), rest).otherwise(F.rtrim(rest, F.lit(CLOSING)))
    start = match["start"] + F.char_length(name)
    return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"), F.concat(match["before"], name).alias("before"), (name != "").alias("assigned"))


def measured(match: Column, path: Column, dictionary: list[str]) -> Column:
    """A located candidate with its features."""
    value, size = match["value"], F.char_length(match["value"])
    share = lambda pattern, text=value: F.regexp_count(text, F.lit(pattern)) / size
    covered = size - F.char_length(F.regexp_replace(value, any_word(dictionary), "")) if dictionary else F.lit(0)
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    quoted = match["before"].rlike("[\"'`]$")
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), value.alias("value"), size.cast("double").alias("length"),
        share(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])").alias("transitions"), share("[0-9]").alias("digits"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(100))).alias("variety"), (covered / size).alias("dictionary"),
        share(unusual_pairs(dictionary), F.lower(value)).alias("unusual_pairs"), share(r"[^\p{L}\p{M}\p{N}\s._,/'’-](?=[\p{L}\p{N}])").alias("symbols"), share(r"\s").alias("spaces"),
        flag(value.rlike(REFERENCE) | (~quoted & value.rlike(CODE))).alias("reference"), flag(match["assigned"]).alias("assigned"), flag(path.rlike(HARMLESS_PATH)).alias("harmless_path"),
        flag(match["assigned"] | match["before"].rlike(CREDENTIAL_NAME)).alias("credential_name"), flag(match["before"].rlike(HARMLESS_WORDS)).alias("harmless_words"),
        flag(quoted).alias("quoted"))


def candidates(docs: DataFrame, dictionary: list[str]) -> Column:
    """Every candidate of the text with its features; `source` is taken as the document's path."""
    path = F.col("source") if "source" in docs.columns else F.lit("")
    found = F.filter(F.transform(matches(F.col("text"), CANDIDATE), located), lambda match: F.char_length(match["value"]) >= LEAST_LENGTH)
    return F.transform(found, lambda match: measured(match, path, dictionary))


def rule_label(finding: Column) -> Column:
    """The label of a finding that rules can decide, else null.

    1: values of known formats; random values after a credential's name; values assigned to one that mix letters with
    digits or symbols, or whose letters form no words. 0: numbers, references, repetitive or word-like values and those
    that a harmless word precedes.
    """
    random = (finding["transitions"] > 0.1) & (finding["variety"] > 0.15) & (finding["dictionary"] < 0.4)
    mixed = finding["value"].rlike(r"\p{L}") & ((finding["digits"] > 0) | (finding["symbols"] > 0))
    password = (finding["assigned"] == 1) & (finding["length"] >= 6) & (finding["spaces"] == 0) & (finding["variety"] > 0.15) & (mixed | (finding["unusual_pairs"] > 0.2))
    word = (finding["assigned"] == 0) | ~finding["value"].rlike(r"\p{L}") | (finding["unusual_pairs"] < 0.1) | (finding["variety"] <= 0.15)
    harmless = (finding["harmless_words"] == 1) | (finding["reference"] == 1)
    secret = password | (random & ((finding["credential_name"] == 1) | finding["value"].rlike(KNOWN_PREFIX)))
    return F.when(harmless, 0.0).when(secret, 1.0).when(~random & word, 0.0)


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 6) -> RandomForestClassificationModel | None:
    """A random forest over FEATURES, from rows with a `label` and a `weight`; None unless both labels occur.

    Every tree sees all rows, so that none misses a rare kind of secret; they differ by the features they may choose from.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled).select("features", "label", "weight").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, bootstrap=False, weightCol="weight", seed=5).fit(rows)
    finally:
        rows.unpersist()


def forest_vote(model: RandomForestClassificationModel | None) -> Callable[[Column], Column]:
    """The trees' mean probability of a secret, as an expression over a measured candidate."""
    if model is None:
        return lambda finding: F.coalesce(rule_label(finding), finding["credential_name"])

    def rules(node) -> tuple:
        if node.numDescendants() == 0:
            stats = node.impurityStats().stats()
            return (stats[1] / (stats[0] + stats[1]),)
        return FEATURES[node.split().featureIndex()], node.split().threshold(), rules(node.leftChild()), rules(node.rightChild())

    def expression(node: tuple, finding: Column) -> Column:
        if len(node) == 1:
            return F.lit(float(node[0]))
        name, threshold, low, high = node
        return F.when(finding[name] <= threshold, expression(low, finding)).otherwise(expression(high, finding))

    trees = [rules(tree._call_java("rootNode")) for tree in model.trees]
    return lambda finding: sum((expression(tree, finding) for tree in trees), F.lit(0.0)) / len(trees)


def learned_forest(docs: DataFrame, dictionary: list[str], per_kind: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest from the labelled findings of all documents: about `per_kind` of each class and kind, all kinds with the same weight.

    Kinds differ by length, digits and assignment; a few passwords so count as much as many long keys.
    """
    findings = docs.select("doc_id", F.explode(candidates(docs, dictionary)).alias("finding"))
    labelled = findings.select(F.xxhash64("doc_id", "finding.start", "finding.value").alias("key"), *[f"finding.{name}" for name in FEATURES], rule_label(F.col("finding")).alias("label"))
    kind = F.concat_ws(" ", "label", "assigned", F.col("length") < 16, F.col("digits") > 0)
    labelled = labelled.where(F.col("label").isNotNull()).withColumn("kind", kind).persist()
    try:
        chosen, counts = sample_classes(labelled, "kind", per_kind, "key")
        weight = F.lit(1.0)
        for name, count in counts.items():
            weight = F.when(F.col("kind") == name, per_kind / min(count, per_kind)).otherwise(weight)
        return train_forest(chosen.withColumn("weight", weight).repartition(SAMPLE_TASKS))
    finally:
        labelled.unpersist()


def learned_scan(docs: DataFrame) -> tuple[list[str], Callable[[Column], Column]]:
    """A dictionary of all documents' words, and a forest learned from their labelled findings."""
    dictionary = common_words(docs)
    return dictionary, forest_vote(learned_forest(docs, dictionary))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The documents with `secrets`, an array of (start, end, value, score), and the number of candidates.

    The input's columns are in the struct `row`, so that none can clash.
    """
    dictionary, vote = learned_scan(docs)
    scored = F.transform("candidates", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), vote(x).alias("score")))
    found = docs.select(F.struct(*[F.col(name) for name in docs.columns]).alias("row"), candidates(docs, dictionary).alias("candidates"))
    found = found.select("row", F.size("candidates").alias("n_candidates"), scored.alias("scored"))
    return found.select("row", "n_candidates", F.filter("scored", lambda x: x["score"] >= 0.5).alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced where it was found in `text`; all other texts and columns stay as they are."""
    found = find_secrets(docs)
    text = replace_spans(F.col("row.text"), F.col("secrets"), REPLACEMENT)
    return found.select(*[text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many candidates and secrets, and the secrets' places and scores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    places = F.transform("secrets", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score")))
    return find_secrets(docs).select("row.doc_id", F.col("n_candidates").cast("long"), F.size("secrets").cast("long").alias("n_secrets"), places.alias("secrets"))
