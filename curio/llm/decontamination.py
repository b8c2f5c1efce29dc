"""Benchmark decontamination by template canonicalisation.

Numbers, units and names become typed placeholders, so a benchmark item and the same
item with other values have the same template.  Hashes of template windows are joined to find
documents that may hold an item.  Such a document is contaminated if it has enough of the
item's windows and its slots are consistent: each value of the item is replaced by one
value throughout, and different values by different ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm.tables import stored
from curio.sources.tables import read_table

#: Unit words that become a placeholder after a number.
UNITS = ("mm|cm|km|m|mg|kg|g|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?"
         "|meters?|metres?|grams?|litres?|liters?|percent|dollars?|euros?|cents?")

#: Marks of the placeholders; letters that texts hardly use, so that a placeholder is one word.
NUMBER, UNIT, NAME = "ⓝ", "ⓤ", "ⓟ"
_MARKS = f"{NUMBER}{UNIT}{NAME}"

#: Different windows of a benchmark up to which they are sent to all executors; more are joined by a shuffle.
FEW_WINDOWS = 500_000


def _marked(text: Column) -> Column:
    """The text with a mark before each number, unit and name."""
    text = F.regexp_replace(F.regexp_replace(text, f"[{_MARKS}]", " "), r"(?<![\p{L}\d])(\d+(?:[.,]\d+)*)", f" {NUMBER}$1 ")
    text = F.regexp_replace(text, rf"({NUMBER}[\d.,]+ +)(?i:({UNITS}))(?![\p{{L}}\d])", f"$1 {UNIT}$2 ")
    return F.regexp_replace(text, r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)", f"{NAME}$1")


def _words(text: Column) -> Column:
    """Lower-case words, of which placeholders still show their value behind the mark."""
    split = F.split(F.lower(_marked(F.coalesce(text, F.lit("")))), rf"[^\p{{L}}\d.,{_MARKS}]+|[.,](?!\d)")
    return F.filter(split, lambda x: x != "")


def _template(words: Column) -> Column:
    return F.transform(words, lambda x: F.when(x.rlike(f"^[{_MARKS}]"), F.substring(x, 1, 1)).otherwise(x))


def _plain(words: Column) -> Column:
    """The words without marks, values and all."""
    return F.transform(words, lambda x: F.translate(x, _MARKS, ""))


def _wording(template: Column) -> Column:
    """Number of words that are neither placeholders nor numbers."""
    return F.size(F.filter(template, lambda x: ~x.rlike(rf"^[{_MARKS}\d]")))


def _windows(template: Column, n: int) -> Column:
    """(``place``, ``window``) of every window; a shorter text is one window."""
    last = F.greatest(F.size(template) - n, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda at: F.struct(at.alias("place"), F.xxhash64(F.slice(template, at + 1, n)).alias("window")))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _slots_agree(pairs: Column) -> Column:
    """Whether (item value, document value) pairs match one to one."""
    different = F.size(F.array_distinct(pairs))
    return ((F.size(F.array_distinct(F.transform(pairs, lambda x: x.own))) == different)
            & (F.size(F.array_distinct(F.transform(pairs, lambda x: x.found))) == different))


def _keys(template: str, n: int, similarity: float) -> Column:
    """Windows of an item of which every document with enough of its windows holds one.

    These are all windows with two words of wording, and where they are few,
    those with the most wording, one more than a document may lack.
    """
    ranked = F.array_sort(F.array_distinct(F.transform("windows", lambda x: F.struct(
        (-_wording(F.slice(template, x.place + 1, n))).alias("rank"), x.window.alias("window")))))
    return _once(ranked, lambda all_: F.transform(
        F.filter(all_, lambda x, i: (x.rank <= -2) | (i <= F.size(all_) * (1 - similarity) + 1e-9)), lambda x: x.window))


def _held(documents: DataFrame, items: DataFrame, form: Callable[[Column], Column], n: int, similarity: float) -> DataFrame:
    """Documents that hold enough ``n``-word windows of an item, where ``form`` turns words into what is compared."""
    items = items.withColumn("template", form(F.col("words"))).withColumn("windows", _windows(F.col("template"), n))
    items = stored(items.withColumn("keys", _keys("template", n, similarity)), "benchmark-templates")
    keys = (items.select("item_id", "keys", F.explode("windows").alias("at")).where(F.array_contains("keys", F.col("at.window")))
            .groupBy(F.col("at.window").alias("window")).agg(F.collect_list(F.struct("item_id", "at.place")).alias("items")))
    keys = stored(keys, "benchmark-keys")
    keys = F.broadcast(keys) if keys.count() <= FEW_WINDOWS else keys
    places = _once(form(_words(F.col("text"))), lambda x: _windows(x, n))
    spots = (documents.select("doc_id", F.explode(places).alias("at"))
             .select("doc_id", F.col("at.place").alias("place"), F.col("at.window").alias("window"))
             .join(keys, "window").select("doc_id", "place", F.explode("items").alias("item"))
             .groupBy("doc_id", F.col("item.item_id").alias("item_id"), (F.col("place") - F.col("item.place")).alias("offset"))
             .agg(F.count("*").alias("hits"))
             .groupBy("doc_id", "item_id").agg(F.max("hits").alias("most"), F.collect_list(F.struct("hits", "offset")).alias("places"))
             .withColumn("places", F.filter("places", lambda x: x.hits * 2 >= F.col("most"))))
    spots = stored(spots, "benchmark-spots")
    held = (documents.join(spots.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", _words(F.col("text")).alias("found")))
    held = stored(held, "benchmark-candidates").withColumn("found_template", form(F.col("found")))
    held = held.withColumn("found_windows", F.transform(_windows(F.col("found_template"), n), lambda x: x.window))
    own = F.array_distinct(F.transform("windows", lambda x: x.window))

    def changes(place: Column) -> Column:
        """Number of slots with another value where the item would stand at ``place``, or null if they contradict each other."""
        near = F.slice("found", F.greatest(place.offset, F.lit(0)) + 1, F.size("words"))
        item = F.slice("words", F.greatest(-place.offset, F.lit(0)) + 1, F.size("words"))
        pairs = F.zip_with(item, near, lambda a, b: F.struct(a.alias("own"), b.alias("found")))
        slots = F.filter(pairs, lambda x: x.own.rlike(f"^[{_MARKS}]") & (F.substring(x.own, 1, 1) == F.substring(x.found, 1, 1)))
        return _once(slots, lambda x: F.when(_slots_agree(x), F.size(F.filter(x, lambda y: y.own != y.found))))

    return (spots.join(items, "item_id").join(held, "doc_id")
            .withColumn("overlap", F.size(F.array_intersect(own, F.col("found_windows"))) / F.size(own))
            .where(F.col("overlap") >= similarity)
            .withColumn("changed", F.array_min(F.transform("places", changes))).where("changed is not null")
            .select("doc_id", "item_id", "overlap", "changed"))


def contaminated(documents: DataFrame, benchmark: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, units and names.

    Returns ``doc_id``, ``item_id``, ``overlap`` (share of the item's ``n``-word template
    windows that the document has, at least ``similarity``) and ``changed`` (slots with another
    value).  Null and empty texts neither hold nor are items.  An item shorter than a window
    is one window of its own length.  An item with fewer than two words of wording is
    held only with its own values, as any list of numbers has its template.  Every place of a
    document where much of an item stands is tested, so a copy counts whatever else is beside it.
    Repeated rows change nothing.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("n", F.least(F.size("words"), F.lit(n))).withColumn("worded", _wording(_template(F.col("words"))) > 1)
    # A capital at its start can make an item's first word a name within a sentence; with few windows that alone hides a copy.
    windows = F.size(F.array_distinct(F.transform(_windows(_template(F.col("words")), n), lambda x: x.window)))
    items = stored(items.withColumn("brief", windows * (1 - similarity) < 1 - 1e-9), "benchmark-items")
    kinds = items.select("n", "worded", "brief").distinct().collect()
    parts = [_held(documents, items.where((F.col("n") == size) & F.col("worded")), _template, size, similarity)
             for size in sorted({x.n for x in kinds if x.worded} or {n})]
    parts += [_held(documents, items.where((F.col("n") == size) & (~F.col("worded") | F.col("brief"))), _plain, size, similarity)
              for size in sorted({x.n for x in kinds if x.brief or not x.worded})]
    return (reduce(DataFrame.unionByName, parts).groupBy("doc_id", "item_id")
            .agg(F.max("overlap").alias("overlap"), F.min_by("changed", F.struct(-F.col("overlap"), "changed")).alias("changed")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that hold an item of the stored benchmark."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
