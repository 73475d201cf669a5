"""Many text searches at once through an inverted index of letter triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, size: int) -> Column:
    """The runs of ``size`` characters in ``text``; none when it is shorter."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda at: F.substring(text, at, size)), F.array().cast("array<string>"))


def gram_index(texts: DataFrame) -> DataFrame:
    """(gram, id, text): every text (id, text) under each run of one to three of its characters."""
    runs = F.array_distinct(F.concat(*[_grams(F.col("text"), n) for n in range(1, GRAM + 1)]))
    return texts.select(F.explode(runs).alias("gram"), "id", "text")


def containing(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """(q, id) for every query ``q`` and all texts (id, text) that contain it.

    A query looks only where the rarest of its letter triples occurs, so the cost
    follows the length of that list and not the number of texts. Queries shorter than a
    triple have lists of their own.
    """
    index = gram_index(texts)
    sizes = index.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    own = F.when(F.length("q") < GRAM, F.array("q")).otherwise(F.array_distinct(_grams(F.col("q"), GRAM)))
    # A run of letters that no text has is the rarest of all and finds nothing.
    rarest = (queries.select("q", F.explode(own).alias("gram")).join(sizes, "gram", "left")
              .groupBy("q").agg(F.min_by("gram", F.struct(F.coalesce("n", F.lit(0)), "gram")).alias("gram")))
    return rarest.join(index, "gram").where(F.contains("text", "q")).select("q", "id")


def starting_with(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """(q, id) for every query ``q`` and all texts (id, text) that start with it."""
    starts = texts.select("id", F.explode(F.transform(F.sequence(F.lit(1), F.length("text")), lambda n: F.substring("text", F.lit(1), n)))
                          .alias("q")).where(F.length("q") > 0)
    return queries.join(starts, "q").select("q", "id")


def search_many_drugs(dindex: DataFrame, queries: DataFrame) -> DataFrame:
    """(q, rxcui, name) of all drugs that each query finds: by a part of the name in any
    case, or by the start of the id. ``queries`` holds lower-case texts ``q``; blank and
    null ones find nothing."""
    wanted = queries.where(F.length("q") > 0).select("q").distinct()
    names = dindex.select(F.col("rxcui").alias("id"), F.lower("name").alias("text"))
    ids = dindex.select(F.col("rxcui").alias("id"), F.col("rxcui").alias("text"))
    hits = containing(wanted, names).unionByName(starting_with(wanted, ids)).distinct()
    return hits.join(dindex.select(F.col("rxcui").alias("id"), "name"), "id").select("q", F.col("id").alias("rxcui"), "name")
