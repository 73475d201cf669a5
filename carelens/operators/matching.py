"""Identifier matching: drug names from the concept extract and locator county
codes to census FIPS codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import normalize_name, state_code, strip_designator

# Term types in order of preference for a drug's display name.
TTY_PRIORITY = ("SCD", "SBD", "GPCK", "BPCK", "SCDG", "SBDG", "SCDC", "SBDC", "SCDF", "SBDF",
                "MIN", "PIN", "IN", "BN", "DF")
# Term types that name a generic or a branded product.
GENERIC_TTYS = ("SCD", "GPCK", "SCDG", "SCDC", "SCDF", "IN", "MIN", "PIN")
BRAND_TTYS = ("SBD", "BPCK", "SBDG", "SBDC", "SBDF", "BN")
UNKNOWN_NAME = "(unknown)"


def brand_generic(tty) -> F.Column:
    t = F.col(tty) if isinstance(tty, str) else tty
    return (F.when(t.isin(*GENERIC_TTYS), F.lit("generic"))
            .when(t.isin(*BRAND_TTYS), F.lit("brand")).otherwise(F.lit("")))


def drug_universe(formulary_ndc: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct non-null drug ids of the formulary and exclusion extracts."""
    return (formulary_ndc.select(F.col("RXCUI").alias("rxcui"))
            .unionByName(excluded.select(F.col("RXCUI").alias("rxcui")))
            .where(F.col("rxcui").isNotNull()).distinct())


def best_concepts(concepts: DataFrame) -> DataFrame:
    """Per drug id, the usable concept with the best term type (ties: smallest name)."""
    prio = F.array_position(F.array(*[F.lit(t) for t in TTY_PRIORITY]), F.col("TTY"))
    usable = concepts.where((F.col("SAB") == "RXNORM") & (F.col("SUPPRESS") == "N") & (prio > 0))
    best = usable.groupBy("RXCUI").agg(F.min(F.struct(prio.alias("p"), F.col("STR").alias("s"),
                                                      F.col("TTY").alias("t"))).alias("b"))
    return best.select(F.col("RXCUI").alias("rxcui"), F.col("b.s").alias("name"), F.col("b.t").alias("tty"))


def resolve_names(universe: DataFrame, concepts: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Display name, term type and brand/generic class for every drug id of ``universe``.

    Ids without a usable concept try ``fallback`` (rxcui, name, tty), such as a
    landed history of retired concepts, before getting ``(unknown)``.
    """
    best = best_concepts(concepts)
    if fallback is not None:
        missing = universe.join(best.select("rxcui"), "rxcui", "left_anti")
        second = (fallback.groupBy("rxcui").agg(F.min(F.struct("name", "tty")).alias("b"))
                  .select("rxcui", F.col("b.name").alias("name"), F.col("b.tty").alias("tty"))
                  .join(missing, "rxcui", "left_semi"))
        best = best.unionByName(second)
    return (universe.join(best, "rxcui", "left")
            .select("rxcui",
                    F.coalesce("name", F.lit(UNKNOWN_NAME)).alias("name"),
                    F.coalesce("tty", F.lit("")).alias("tty"),
                    brand_generic(F.coalesce("tty", F.lit(""))).alias("brand_generic")))


def county_name_keys(geo: DataFrame, census: DataFrame) -> DataFrame:
    """Comparison keys for locator and census county names."""
    loc = geo.select(F.lit("locator").alias("source"), F.col("COUNTY_CODE").alias("code"),
                     F.col("COUNTY").alias("name"))
    cen = census.select(F.lit("census").alias("source"),
                        F.concat("STATEFP", "COUNTYFP").alias("code"), F.col("COUNTYNAME").alias("name"))
    both = loc.unionByName(cen).withColumn("norm", normalize_name("name"))
    return both.withColumn("stripped", strip_designator("norm"))


def _census_keys(census: DataFrame) -> DataFrame:
    norm = normalize_name("COUNTYNAME")
    c = census.select(F.trim("STATE").alias("state"), F.concat("STATEFP", "COUNTYFP").alias("fips"),
                      norm.alias("norm"))
    c = c.withColumn("stripped", strip_designator("norm"))
    return (c.withColumn("nospace", F.regexp_replace("stripped", " ", ""))
            .withColumn("is_county", F.col("norm").endswith(" COUNTY")))


def _key_lookup(keys: DataFrame, key: str, prefer_county: bool) -> DataFrame:
    """(state, key) -> one fips: the largest, or for designator-free keys the
    largest among '... COUNTY' names, else the smallest."""
    if prefer_county:
        agg = F.coalesce(F.max(F.when(F.col("is_county"), F.col("fips"))), F.min("fips"))
    else:
        agg = F.max("fips")
    return keys.groupBy("state", F.col(key).alias("k")).agg(agg.alias("fips"))


def match_counties(geo: DataFrame, census: DataFrame) -> DataFrame:
    """Map each locator county code to a census FIPS within its state by a
    cascade: exact, locator to stripped census, both stripped, both without spaces.

    The census list is a fixed national reference (a few thousand counties), so
    its lookups are broadcast.
    """
    keys = _census_keys(census)
    exact = F.broadcast(_key_lookup(keys, "norm", False))
    stripped = F.broadcast(_key_lookup(keys, "stripped", True))
    nospace = F.broadcast(_key_lookup(keys, "nospace", True))
    norm = normalize_name("COUNTY")
    loc = geo.select(F.col("COUNTY_CODE").alias("county_code"), state_code("STATENAME").alias("state"),
                     norm.alias("norm"))
    loc = loc.withColumn("stripped", strip_designator("norm"))
    loc = loc.withColumn("nospace", F.regexp_replace("stripped", " ", ""))

    def probe(df, lookup, col, out):
        l = lookup.select(F.col("state").alias("_s"), F.col("k").alias("_k"), F.col("fips").alias(out))
        return df.join(l, (df["state"] == l["_s"]) & (df[col] == l["_k"]), "left").drop("_s", "_k")

    m = probe(loc, exact, "norm", "f1")
    m = probe(m, stripped, "norm", "f2")
    m = probe(m, stripped, "stripped", "f3")
    m = probe(m, nospace, "nospace", "f4")
    return m.select("county_code", F.coalesce("f1", "f2", "f3", "f4").alias("fips"))


MOST_TYPING_ERRORS = 2


def _shortened(names: F.Column) -> F.Column:
    """The texts of an array and all texts with one character less."""
    without = lambda name: F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda at: F.concat(
        F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without))))


def _deletion_keys(name: str) -> F.Column:
    keys = F.array(name)
    for _ in range(MOST_TYPING_ERRORS):
        keys = _shortened(keys)
    return keys


def repair_counties(geo: DataFrame, census: DataFrame) -> DataFrame:
    """``match_counties`` with suggestions for names that it cannot match: county_code,
    fips, distance (0 for its matches; null with fips where no name is near enough).

    A suggestion is the county of the same state whose name, without designator and
    spaces, takes the fewest typing errors, two at most; ties go to the smaller fips. Two
    such names have a text in common once up to two characters are left out of each, so
    an equality join on those texts finds them.
    """
    matched = match_counties(geo, census)
    key = lambda column: F.regexp_replace(strip_designator(normalize_name(column)), " ", "")
    open_ = (matched.where(F.col("fips").isNull()).select("county_code")
             .join(geo.select(F.col("COUNTY_CODE").alias("county_code"), state_code("STATENAME").alias("state"), key("COUNTY").alias("name")),
                   "county_code").where(F.col("state").isNotNull()).distinct())
    known = census.select(F.trim("STATE").alias("state"), F.concat("STATEFP", "COUNTYFP").alias("fips"), key("COUNTYNAME").alias("known"))
    distance = F.levenshtein("name", "known")
    near = (open_.withColumn("key", F.explode(_deletion_keys("name")))
            .join(known.withColumn("key", F.explode(_deletion_keys("known"))), ["state", "key"])
            .where(distance <= MOST_TYPING_ERRORS).groupBy("county_code")
            .agg(F.min(F.struct(distance.alias("distance"), "fips")).alias("best")))
    return (matched.join(near, "county_code", "left")
            .select("county_code", F.coalesce("fips", "best.fips").alias("fips"),
                    F.when(F.col("fips").isNotNull(), F.lit(0)).otherwise(F.col("best.distance")).alias("distance")))
