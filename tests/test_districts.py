"""District sheets: key resolution, preferred year, parsed values (invented rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ortsblick.plans import districts as D
from ortsblick.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def register(spark):
    return spark.createDataFrame(
        [(1, 1, "Lindenau-Sandberg", "A", None), (2, 2, "Kernstadt", "B", None),
         (3, 3, "Linden-Sandweg", "C", None)], SCHEMAS["area_register"])


def test_abbreviations_resolve_to_one_register_key(spark, register):
    raw = spark.createDataFrame([("lindena-sandbe",), ("linden-sand",), ("kern",), ("kernstadt",)], "key string")
    got = {r.key: (r.resolved, r.in_register)
           for r in D.resolve_district_keys(raw, D.register_district_keys(register)).collect()}
    assert got["lindena-sandbe"] == ("lindenau-sandberg", True)
    assert got["linden-sand"] == ("linden-sand", False)      # two register keys fit
    assert got["kern"] == ("kernstadt", True)
    assert got["kernstadt"] == ("kernstadt", True)


def test_preferred_year_and_master(spark, register):
    rows = [("tourism_totals", "Kernstadt", 2023, "Guests", "1,000"),
            ("tourism_totals", "Kernstadt", 2024, "Guests", "2 000"),
            ("tourism_totals", "Kernst.", 2024, "Guests", "+5"),
            ("tourism_changes", "Kernstadt", 2022, "Change", "+3.5%"),
            ("toilets", "Kernstadt", None, "ID", "WC1"), ("toilets", "Kernstadt", None, "ID", None),
            ("rent_prices", "Kernstadt", 2024, "minRent", "10"),
            ("rent_prices", "Kernstadt", 2024, "minRent", "k.A."),
            ("rent_prices", "Kernstadt", 2024, "minRent", "12"),
            ("cars", None, 2024, "Total", "7")]
    src = spark.createDataFrame(rows, SCHEMAS["district_sources"])
    cleaned = D.clean_sheet_rows(src, register)
    assert cleaned.count() == len(rows)
    kept = D.with_preferred_year(cleaned, D.TOURISM_SHEETS).where(F.col("bezirk").isNotNull())
    got = {(r.source, r.indicator): (r.value, r.n) for r in kept.groupBy("source", "indicator").agg(
        F.when(F.col("source") == "toilets", F.count("value_text").cast("double"))
        .when(F.col("source") == "rent_prices", F.avg("value")).otherwise(F.sum("value")).alias("value"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert got[("tourism_totals", "Guests")] == (2005.0, 2)
    assert got[("tourism_changes", "Change")] == (3.5, 1)
    assert got[("toilets", "ID")] == (1.0, 2)
    assert got[("rent_prices", "minRent")] == (11.0, 3)
    assert ("cars", "Total") not in got


def _key(raw):
    import re
    if raw is None:
        return None
    s = raw.strip().lower()
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        s = s.replace(a, b)
    return re.sub(r"[\s\-–]+", "-", s.replace(".", ""))


def _value(text):
    import re
    if text is None:
        return None
    s = re.sub(r"[,\s]", "", text.strip())
    s = re.sub(r"^\+", "", s)
    s = re.sub(r"%$", "", s)
    return float(s) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


def test_district_master_matches_pandas(spark, data_dir):
    import os
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        if os.path.isdir(folder):
            check_master(spark, folder)


def check_master(spark, folder):
    from ortsblick.sources.tables import Inputs
    t = Inputs(spark, folder)
    reg = {_key(r.bezirk) for r in t.area_register.collect() if r.bezirk is not None}

    def resolve(k):
        if k is None or k in reg:
            return k
        parts = k.split("-")
        fits = [g for g in reg if len(g.split("-")) == len(parts)
                and all(gp.startswith(p) for p, gp in zip(parts, g.split("-")))]
        return fits[0] if len(fits) == 1 else k

    rows = t.district_sources.collect()
    pref = {}
    for sheet in ("tourism_totals", "tourism_changes"):
        years = [r.year for r in rows if r.source == sheet and r.year is not None]
        if years:
            pref[sheet] = 2024 if 2024 in years else max(years)
    groups = {}
    for r in rows:
        if r.source in pref and r.year != pref[r.source]:
            continue
        k = resolve(_key(r.bezirk))
        if k is None:
            continue
        groups.setdefault((k, r.source, r.indicator), []).append(r.value)
    want = {}
    for (k, src, ind), vals in groups.items():
        parsed = [_value(v) for v in vals if _value(v) is not None]
        if src == "toilets":
            v = float(sum(v is not None for v in vals))
        elif src == "rent_prices":
            v = sum(parsed) / len(parsed) if parsed else None
        else:
            v = sum(parsed) if parsed else None
        want[(k, src, ind)] = (v, len(vals))
    got = {(r.bezirk, r.source, r.indicator): (r.value, r.n_rows)
           for r in D.district_master_build(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (v, n) in want.items():
        assert got[key][1] == n
        assert (got[key][0] is None and v is None) or got[key][0] == pytest.approx(v)


def test_abbreviated_keys_meet_only_register_keys_that_share_their_longest_part(spark):
    """All pairs compared one by one give the same keys, with empty parts and ambiguous ones."""
    register = ["ost-hafen", "ost-hain", "osten-hafen", "nord", "nordend", "alt-nord-hof", "west--tor", "sued"]
    raw = ["o-haf", "os-ha", "oste-h", "nord", "no", "norde", "a-n-h", "w--t", "s", "x", "ost", "", "-", "ost-hafen-x", "hafen"]
    got = {r.key: r.resolved for r in D.resolve_district_keys(
        spark.createDataFrame([(k,) for k in raw], "key string"),
        spark.createDataFrame([(k,) for k in register], "reg_key string")).collect()}

    def expected(key):
        parts = key.split("-")
        fits = [r for r in register if len(r.split("-")) == len(parts) and all(map(str.startswith, r.split("-"), parts))]
        return fits[0] if key not in register and len(fits) == 1 and any(parts) else key

    assert got == {k: expected(k) for k in raw}


def test_headers_with_one_standard_name_share_a_column(spark, monkeypatch):
    """The first header by spelling that has a value counts, however the rows are dealt."""
    master = spark.createDataFrame(
        [("nord", "trees", "Street trees", 2.0), ("nord", "trees", "Street-trees", 3.0), ("nord", "trees", "STREET TREES", None),
         ("west", "trees", "Street-trees", 4.0), ("west", "cars", "Total", None)],
        "bezirk string, source string, indicator string, value double")
    for parts in (1, 5):
        monkeypatch.setattr(D, "district_master", lambda *_: master.repartition(parts))
        got = {r.bezirk: (r.trees__street_trees, r.cars__total) for r in D.district_enrichment(spark, "").collect()}
        assert got == {"nord": (2.0, None), "west": (4.0, None)}


def test_rankings_put_missing_values_last(spark, monkeypatch):
    master = spark.createDataFrame([("b", "s", "i", 2.0), ("a", "s", "i", 2.0), ("c", "s", "i", None), ("d", "s", "i", 9.0), ("a", "s", "j", 1.0)],
                                   "bezirk string, source string, indicator string, value double")
    monkeypatch.setattr(D, "district_master", lambda *_: master)
    assert sorted((r.indicator, r["rank"], r.bezirk) for r in D.district_rankings(spark, "").collect()) == [
        ("i", 1, "d"), ("i", 2, "a"), ("i", 3, "b"), ("i", 4, "c"), ("j", 1, "a")]
