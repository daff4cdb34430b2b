"""Answering every admitted lookup call of the request log in one batch.

Each call's arguments are validated with their JSON types, then the number of rows its
lookup returns is computed for all calls at once. Name matching (case-insensitive
containment with '%' and '_' wildcards) cannot use an equality join, so candidate
(pattern, name) pairs come from an n-gram index: a name is a candidate for a pattern
only if it contains the first trigram (or the whole text, when shorter) of the pattern's
longest literal run; every candidate is then verified with the exact ``ILIKE``. Only the
distinct patterns and the distinct names of the dimensions take part, and row counts are
pre-aggregated per name before they meet the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.cleaning import like_contains
from agrolens.operators.lookups import RESULT_CAP

TOOLS = ("production", "season_rain", "prices", "revenue_per_hectare")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _string(v: Column, name: str) -> tuple[Column, Column]:
    ok = _field_type(v, name) == "STRING"
    return ok, F.try_variant_get(v, f"$.{name}", "string")


def _integer(v: Column, name: str, optional: bool = False) -> tuple[Column, Column]:
    kind = _field_type(v, name)
    value = F.try_variant_get(v, f"$.{name}", "int")
    ok = (kind == "BIGINT") & value.isNotNull()
    if optional:
        ok = ok | kind.isNull() | (kind == "VOID")
        value = F.when(kind == "BIGINT", value)
    return ok, value


def parse_calls(calls: DataFrame) -> DataFrame:
    """(event_id, tool, arguments) -> plus ok, municipality, crop, year, first_year, last_year."""
    # A column of its own, so that the text is parsed once and not for every field.
    calls = calls.withColumn("_arguments", F.try_parse_json(F.col("arguments")))
    v = F.col("_arguments")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    m_ok, m = _string(v, "municipality")
    c_ok, c = _string(v, "crop")
    y_opt_ok, y_opt = _integer(v, "year", optional=True)
    y_ok, y = _integer(v, "year")
    s_ok, s = _integer(v, "season")
    a_ok, a = _integer(v, "first_year")
    b_ok, b = _integer(v, "last_year")
    tool = F.col("tool")
    ok = is_obj & (F.when(tool == "production", m_ok & c_ok & y_opt_ok)
                   .when(tool == "season_rain", m_ok & s_ok)
                   .when(tool == "prices", c_ok & a_ok & b_ok)
                   .when(tool == "revenue_per_hectare", m_ok & c_ok & y_ok))
    return calls.select(
        "event_id", "tool", F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(tool.isin("production", "season_rain", "revenue_per_hectare"), m).alias("municipality"),
        F.when(tool.isin("production", "prices", "revenue_per_hectare"), c).alias("crop"),
        F.when(tool == "production", y_opt).when(tool == "revenue_per_hectare", y)
        .when(tool == "season_rain", s).alias("year"),
        F.when(tool == "prices", a).alias("first_year"),
        F.when(tool == "prices", b).alias("last_year"))


def _key(text: Column) -> Column:
    """Index key of a pattern: first trigram of its longest literal run (or the run itself)."""
    runs = F.split(F.lower(text), "[%_]")
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    return F.substring(longest, 1, 3)


def _grams(name: Column) -> Column:
    """Every distinct substring of length 1 to 3 of the lower-cased name, plus ''."""
    low = F.lower(name)
    n = F.length(low)
    grams = F.flatten(F.transform(F.array(F.lit(1), F.lit(2), F.lit(3)), lambda size: F.transform(
        F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))),
        lambda i: F.substring(low, i, size))))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.filter(grams, lambda g: F.length(g) > 0)))


def match_patterns(patterns: DataFrame, names: DataFrame, pattern_col: str, name_col: str) -> DataFrame:
    """(pattern, name) pairs where the name contains the pattern (ILIKE rules)."""
    keyed = patterns.select(pattern_col).distinct().withColumn("_g", _key(F.col(pattern_col)))
    grams = names.select(name_col).distinct().select(name_col, F.explode(_grams(F.col(name_col))).alias("_g"))
    return (keyed.join(grams, "_g")
            .where(F.ilike(F.col(name_col), like_contains(F.col(pattern_col))))
            .select(pattern_col, name_col).distinct())


def _capped(n: Column) -> Column:
    return F.least(F.coalesce(n, F.lit(0)), F.lit(RESULT_CAP)).cast("int")


def count_results(calls: DataFrame, prod_view: DataFrame, season_view: DataFrame, price_view: DataFrame,
                  revenue: DataFrame) -> DataFrame:
    """Rows each valid call's lookup returns (at most the result cap)."""
    valid = calls.where("ok")
    m_match = match_patterns(valid.where(F.col("municipality").isNotNull()).select(F.col("municipality").alias("m")),
                             prod_view.select("municipality").unionByName(season_view.select("municipality")),
                             "m", "municipality")
    c_match = match_patterns(valid.where(F.col("crop").isNotNull()).select(F.col("crop").alias("c")),
                             prod_view.select("crop").unionByName(price_view.select("crop")), "c", "crop")

    def per_name(view: DataFrame, cols: list[str]) -> DataFrame:
        return view.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))

    prod = (valid.where(F.col("tool") == "production")
            .select(F.col("municipality").alias("m"), F.col("crop").alias("c"), F.col("year").alias("y")).distinct())
    prod_n = (prod.join(m_match, "m").join(c_match, "c")
              .join(per_name(prod_view, ["municipality", "crop", "year"]), ["municipality", "crop"])
              .where(F.col("y").isNull() | (F.col("year") == F.col("y")))
              .groupBy("m", "c", "y").agg(F.sum("_n").alias("_rows")))
    rev = (valid.where(F.col("tool") == "revenue_per_hectare")
           .select(F.col("municipality").alias("m"), F.col("crop").alias("c"), F.col("year").alias("y")).distinct())
    rev_n = (rev.join(m_match, "m").join(c_match, "c")
             .join(per_name(revenue, ["municipality", "crop", "year"]), ["municipality", "crop"])
             .where(F.col("year") == F.col("y"))
             .groupBy("m", "c", "y").agg(F.sum("_n").alias("_rows")))
    rain = (valid.where(F.col("tool") == "season_rain")
            .select(F.col("municipality").alias("m"), F.col("year").alias("y")).distinct())
    rain_n = (rain.join(m_match, "m")
              .join(per_name(season_view, ["municipality", "season"]), "municipality")
              .where(F.col("season") == F.col("y"))
              .groupBy("m", "y").agg(F.sum("_n").alias("_rows")))
    price = (valid.where(F.col("tool") == "prices")
             .select(F.col("crop").alias("c"), "first_year", "last_year").distinct())
    price_n = (price.join(c_match, "c")
               .join(per_name(price_view, ["crop", "year"]), "crop")
               .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
               .groupBy("c", "first_year", "last_year").agg(F.sum("_n").alias("_rows")))

    def eq(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    out = calls.alias("k")
    out = (out.join(prod_n.alias("p"), (F.col("k.tool") == "production") & eq("k.municipality", "p.m")
                    & eq("k.crop", "p.c") & eq("k.year", "p.y"), "left")
           .join(rev_n.alias("r"), (F.col("k.tool") == "revenue_per_hectare") & eq("k.municipality", "r.m")
                 & eq("k.crop", "r.c") & eq("k.year", "r.y"), "left")
           .join(rain_n.alias("s"), (F.col("k.tool") == "season_rain") & eq("k.municipality", "s.m")
                 & eq("k.year", "s.y"), "left")
           .join(price_n.alias("q"), (F.col("k.tool") == "prices") & eq("k.crop", "q.c")
                 & eq("k.first_year", "q.first_year") & eq("k.last_year", "q.last_year"), "left"))
    rows = F.coalesce(F.col("p._rows"), F.col("r._rows"), F.col("s._rows"), F.col("q._rows"))
    return out.select(
        F.col("k.event_id").alias("event_id"), F.col("k.tool").alias("tool"),
        F.when(F.col("k.ok"), F.lit("ok")).otherwise(F.lit("bad_arguments")).alias("status"),
        F.when(F.col("k.ok"), _capped(rows)).alias("result_rows"))


def explain_unanswered(calls: DataFrame, results: DataFrame, prod_view: DataFrame, season_view: DataFrame,
                       price_view: DataFrame, revenue: DataFrame) -> DataFrame:
    """Why valid calls found no rows, counted per tool and argument texts.

    ``calls`` comes from :func:`parse_calls` and ``results`` from :func:`count_results`. A name is
    unknown when it matches none in the view that the tool reads, in any year; when every name is
    known, the data are missing.
    """
    empty = (calls.join(results.where("status = 'ok' AND result_rows = 0").select("event_id"), "event_id", "left_semi")
             .groupBy("tool", "municipality", "crop").agg(F.count("*").alias("calls")))
    views = {"production": prod_view, "season_rain": season_view, "prices": price_view, "revenue_per_hectare": revenue}

    def known(column: str) -> DataFrame:
        names = None
        for tool, view in views.items():
            if column in view.columns:
                part = view.select(F.lit(tool).alias("tool"), F.col(column).alias("name")).distinct()
                names = part if names is None else names.unionByName(part)
        patterns = empty.where(F.col(column).isNotNull()).select(F.col(column).alias("text"))
        return (match_patterns(patterns, names, "text", "name").join(names, "name")
                .select("tool", F.col("text").alias(column), F.lit(True).alias(f"{column}_known")).distinct())

    unknown = lambda column: F.col(column).isNotNull() & F.col(f"{column}_known").isNull()
    return (empty.join(known("municipality"), ["tool", "municipality"], "left")
            .join(known("crop"), ["tool", "crop"], "left")
            .select("tool", "municipality", "crop",
                    F.when(unknown("municipality"), "unknown_municipality").when(unknown("crop"), "unknown_crop")
                    .otherwise("no_data").alias("reason"), "calls"))
