"""Worked examples of individual rules on rows built here (made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from agrolens.functions.cleaning import clean_place_name, client_of, growing_season, match_name
from agrolens.operators import analytics, indicators, lookups
from agrolens.operators.logged_calls import match_patterns, parse_calls


def test_place_names_lose_only_the_state_suffix(spark):
    names = ["Passo Fundo - RS", "Vale-Alto -RS", "Ijuí  -  RS", "Cruz Alta- RS", "Santa Rosa", "Rio-RS Norte"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_place_name(F.col("n"))).collect()]
    assert got == ["Passo Fundo", "Vale-Alto", "Ijuí", "Cruz Alta", "Santa Rosa", "Rio-RS Norte"]


def test_growing_season_labels(spark):
    days = ["2021-09-30", "2021-10-01", "2021-12-31", "2022-01-01", "2022-03-31", "2022-04-01", "2022-10-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("d"))
    assert [r[0] for r in df.select(growing_season(F.col("d"))).collect()] == [None, 2022, 2022, 2022, 2022, None, 2023]


def test_match_name_case_accents_and_wildcards(spark):
    df = spark.createDataFrame([("Ijuí",), ("Passo Fundo",), ("a_b",), ("axb",), ("50%off",), ("back\\slash",)], "m string")

    def hits(text):
        return sorted(r[0] for r in df.where(match_name(F.col("m"), text)).collect())

    assert hits("IJUÍ") == ["Ijuí"] and hits("ijui") == []
    assert hits("passo") == ["Passo Fundo"]
    assert hits("a_b") == ["a_b", "axb"]
    assert hits("50%f") == ["50%off"]
    assert hits("k\\s") == ["back\\slash"]
    assert len(hits("")) == 6


def test_client_from_forwarding_chain(spark):
    rows = [(" 198.51.0.1 , 10.0.0.1", "10.0.0.1"), (None, " 10.0.0.2 "), ("", ""), ("  ", None), ("a,b", "c")]
    df = spark.createDataFrame(rows, "f string, p string")
    assert [r[0] for r in df.select(client_of(F.col("f"), F.col("p"))).collect()] == \
        ["198.51.0.1", "10.0.0.2", "unknown", "unknown", "a"]


def _mart_rows(spark):
    prod = spark.createDataFrame([
        (2022, 4314100, "Passo Fundo", "RS", 40124, "Soja", Decimal("41000"), Decimal("86100"), Decimal("2100")),
        (2022, 4306106, "Cruz Alta", "RS", 40124, "Soja", Decimal("1000"), Decimal("1337"), Decimal("1337")),
        (2022, 4310207, "Ijuí", "RS", 40124, "Soja", None, None, None),
        (2022, 4399999, "Vale-Alto", "RS", 40102, "Arroz", Decimal("10"), Decimal("80"), Decimal("8000")),
    ], "year int, municipality_id int, municipality string, state string, crop_id int, crop string, "
       "harvested_ha decimal(18,6), produced_t decimal(18,6), yield_kg_ha decimal(18,6)")
    price = spark.createDataFrame([(40124, 2022, 4, Decimal("180.300000"), 60), (40124, 2023, 4, Decimal("140"), 60)],
                                  "crop_id int, year int, month int, price_per_bag decimal(18,6), kg_per_bag int")
    codes = spark.createDataFrame([(40124, "Soja", 4, [216, 214, 112]), (40102, "Arroz", None, [216, 214, 112])],
                                  "crop_id int, crop string, harvest_month int, variable_ids array<int>")
    return prod, price, codes


def test_revenue_rounds_exact_ties_up(spark):
    prod, price, codes = _mart_rows(spark)
    got = {r.municipality_id: r.revenue_per_ha for r in indicators.revenue_per_hectare(prod, price, codes).collect()}
    assert got == {4314100: Decimal("6310.50"), 4306106: Decimal("4017.69")}
    trend = indicators.revenue_trend(indicators.revenue_per_hectare(prod, price, codes)).collect()
    assert [(r.crop, r.revenue_per_ha) for r in trend] == [("Soja", Decimal("5164"))]


def test_top_producers_and_trends(spark):
    prod, _, _ = _mart_rows(spark)
    dim_crop = spark.createDataFrame([(40124, "Soja"), (40102, "Arroz")], "crop_id int, crop string")
    top = indicators.top_producers(indicators.latest_year(prod), dim_crop).collect()
    assert [(r.municipality, r.produced_t) for r in top] == [("Passo Fundo", Decimal("86100")), ("Cruz Alta", Decimal("1337"))]
    trend = {r.crop: r.produced_t for r in indicators.production_trend(prod).collect()}
    assert trend == {"Soja": Decimal("87437"), "Arroz": Decimal("80")}
    yields = {r.crop: r.yield_kg_ha for r in indicators.yield_trend(prod).collect()}
    assert yields == {"Soja": 1718.5, "Arroz": 8000.0}


def test_lookup_production_binds_parameters(spark):
    prod, _, _ = _mart_rows(spark)
    got = lookups.lookup_production(prod, "passo", "soja", 2022).collect()
    assert [(r.municipality, r.produced_t) for r in got] == [("Passo Fundo", 86100.0)]
    assert lookups.lookup_production(prod, "IJUÍ", "").count() == 1
    assert lookups.lookup_production(prod, "ijui", "").count() == 0
    assert lookups.lookup_production(prod, "'; DROP TABLE x; --", "").count() == 0


def test_state_yield_rounds_half_up(spark):
    fact = spark.createDataFrame([(1, 2022, 40124, Decimal("3"), Decimal("1.0000045"))],
                                 "municipality_id int, year int, crop_id int, harvested_ha decimal(18,6), "
                                 "produced_t decimal(18,6)").withColumn("yield_kg_ha", F.lit(None).cast("decimal(18,6)"))
    # 1.000005 t * 1000 / 3 ha = 333.335 kg/ha exactly -> 333.34
    got = analytics.state_yield(fact).first()
    assert got.yield_kg_ha == Decimal("333.34") and got.area_ha == Decimal("3")


def test_logged_call_arguments_are_typed(spark):
    calls = spark.createDataFrame([
        (1, "production", '{"municipality": "ijuí", "crop": "soja", "year": 2022}'),
        (2, "production", '{"municipality": "ijuí", "crop": "soja"}'),
        (3, "production", '{"municipality": "ijuí", "crop": "soja", "year": "2022"}'),
        (4, "prices", '{"crop": "soja", "first_year": 2012, "last_year": 2013.0}'),
        (5, "season_rain", '{"municipality": 7, "season": 2022}'),
        (6, "revenue_per_hectare", '{broken'),
        (7, "season_rain", '["municipality", "season"]'),
    ], "event_id bigint, tool string, arguments string")
    ok = {r.event_id: r.ok for r in parse_calls(calls).collect()}
    assert ok == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False}


def test_call_arguments_are_parsed_once(spark, capsys):
    calls = spark.createDataFrame([(1, "prices", "{}")], "event_id bigint, tool string, arguments string")
    parse_calls(calls).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_pattern_index_finds_every_match(spark):
    names = spark.createDataFrame([(n,) for n in ["Ijuí", "Passo Fundo", "Boa Ígu", "São Micoran", "Cruz Alta"]],
                                  "name string")
    pats = spark.createDataFrame([(p,) for p in ["ígu", "o", "", "%", "a_t", "RUZ", "xyz", "o f"]], "p string")
    got = {(r.p, r.name) for r in match_patterns(pats, names, "p", "name").collect()}
    brute = {(p.p, n.name) for p in pats.collect() for n in names.collect()
             if spark.createDataFrame([(n.name,)], "name string").where(match_name(F.col("name"), p.p)).count()}
    assert got == brute


def test_time_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 59),)], "ts timestamp")
    from agrolens.functions.cleaning import utc_day

    assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2026, 3, 2)
