"""Find licence notices in documents by ordered signature rules, in Spark SQL functions alone.

A text is normalised to words.  The words that occur select the rules worth
trying, as each rule names some that all of its matches contain.  A matching rule
marks its places in the text, which gives detections from word to word.  A
detection inside another one of equal or higher priority is dropped, so that
``GNU Lesser General Public License`` isn't also a ``GNU General Public
License``.  Each document is handled on its own, without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.license_rules import LONGEST, RULES, Rule
from tickwise.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but digits, lower-case letters and non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks before and behind a match; normalised text holds neither.
FIRST, LAST = "\x01", "\x02"


def rule_table(rules: list[Rule]) -> Column:
    """The rules as one constant array, which Spark reads once from a single literal."""
    rows = [r._asdict() | {"number": i, "pattern": f" (?:{r.pattern})(?= )"} for i, r in enumerate(rules)]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<number:int,keyword:string,beside:array<string>,"
                       "pattern:string,label:string,priority:int,confidence:double,base:boolean>>")


def marked_words(words: Column, mark: str) -> Column:
    """Numbers of the list's words that carry a mark."""
    return F.filter(F.transform(words, lambda word, i: F.when(F.contains(word, F.lit(mark)), i)), lambda i: i.isNotNull())


def matches(text: Column, rule: Column) -> Column:
    """Places where a rule matches, as detections that sort by start, then the longest and strongest first."""
    # A match begins with the space before its first word, so the mark stands at the word before it.
    words = F.split(F.regexp_replace(text, rule["pattern"], F.lit(f"{FIRST}$0{LAST}")), " ")
    return F.transform(F.arrays_zip(marked_words(words, FIRST).alias("first"), marked_words(words, LAST).alias("last")),
                       lambda at: F.struct(
        at["first"].cast("long").alias("first"), (-at["last"]).cast("long").alias("until"),
        (-rule["priority"]).alias("rank"), rule["number"].alias("rule"), rule["label"].alias("label"),
        rule["confidence"].alias("confidence"), rule["base"].alias("base")))


def outranked(found: Column, rules: Column) -> Column:
    """The detections without those inside another one of equal or higher priority.

    A detection's container starts within ``LONGEST`` words before it, where each
    rule matches ``LONGEST`` times at most.  Only so many are looked at, so that
    the work stays in proportion to the text.
    """
    reach = F.size(rules) * LONGEST

    def free(one: Column, i: Column) -> Column:
        before = F.slice(found, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, reach))
        return one["base"] | ~F.exists(before, lambda other: ~other["base"] & (other["until"] <= one["until"])
                                       & (other["rank"] <= one["rank"]))

    return F.filter(found, free)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices in each document.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``detections``, in
    text order: ``first`` and ``last`` word from 0, ``label``, ``confidence`` and
    ``base`` (a plain phrase, which is never dropped).

    A null text has no words, and neither it nor a blank one has detections.  Rows
    that repeat an id are each scanned, a null id stays null, and other columns
    are ignored.
    """
    rules = RULES if rules is None else rules
    lowered = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), UPPER, LOWER)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " ")).alias("words"))
    keywords = F.lit(sorted({word for r in rules for word in (r.keyword, *r.beside)}))
    listed = F.split("words", " ")
    texts = texts.select("doc_id", "words", F.when(F.col("words") == "", 0).otherwise(F.size(listed)).cast("long").alias("n_words"),
                         F.array_intersect(listed, keywords).alias("keys"))
    words = F.concat(F.lit(" "), "words", F.lit(" "))
    matching = F.filter(rule_table(rules), lambda r: F.array_contains("keys", r["keyword"])
                        & F.arrays_overlap("keys", r["beside"]) & F.regexp("words", r["pattern"]))
    texts = texts.select("doc_id", "n_words", words.alias("words"), "keys") \
        .select("doc_id", "n_words", "words", F.when(F.size("keys") > 0, matching).alias("rules"))
    found = F.array_sort(F.flatten(F.transform("rules", lambda rule: matches(F.col("words"), rule))))
    found = texts.select("doc_id", "n_words", "rules", found.alias("found"))
    kept = F.transform(outranked(F.col("found"), F.col("rules")), lambda one: F.struct(
        one["first"].alias("first"), (-one["until"] - 1).alias("last"), one["label"].alias("label"),
        one["confidence"].alias("confidence"), one["base"].alias("base")))
    return found.select("doc_id", "n_words", F.coalesce(kept, F.array().cast(
        "array<struct<first:bigint,last:bigint,label:string,confidence:double,base:boolean>>")).alias("detections"))


def labels_of(detections: Column) -> Column:
    """The distinct labels, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda one: one["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents; the score is the confidence of the surest detection."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    found = found.withColumn("phrases", F.filter("detections", lambda one: one["base"]))
    starts = F.transform("phrases", lambda one: one["first"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels_of(F.col("phrases")).alias("base_labels"),
        labels_of(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda one: one["confidence"])), F.lit(0.0)).alias("score"),
        "detections")
