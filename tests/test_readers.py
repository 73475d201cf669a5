"""Readers of text extracts, written here to a fresh folder: layouts, literal
quotes, Latin-1 text, trailing delimiters and stacked extracts."""

from __future__ import annotations

import os
import tempfile

import pytest

from carelens.operators import matching
from carelens.sources import extracts

PLAN_COLS = extracts.COVERAGE_LAYOUTS["geo_locator"]


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_pipe_file_keeps_quotes_accents_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="carelens-read-")
    header = "|".join(c.lower() + " " for c in PLAN_COLS)
    # Made-up locator rows: a quoted name, a Latin-1 accent and a single-space blank.
    rows = ['01001|Alabama|"Autauga" Co|01| |02|Region 2', "72021|Puerto Rico|Bayamón| | | | "]
    path = write(os.path.join(folder, "geo.txt"), "\n".join([header] + rows) + "\n", "latin-1")
    df = extracts.read_delimited_text(spark, path, PLAN_COLS, encoding="latin-1")
    got = [tuple(r) for r in df.collect()]
    assert got[0][2] == '"Autauga" Co' and got[0][4] == " "
    assert got[1][2] == "Bayamón"


def test_pipe_file_with_wrong_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="carelens-read-")
    path = write(os.path.join(folder, "geo.txt"), "|".join(reversed(PLAN_COLS)) + "\nx|y|z|a|b|c|d\n")
    with pytest.raises(ValueError):
        extracts.read_delimited_text(spark, path, PLAN_COLS)


def test_concept_file_with_trailing_delimiter(spark):
    folder = tempfile.mkdtemp(prefix="carelens-read-")
    # Made-up concept rows: an empty field, the literal text NA and a quoted name.
    lines = ["1|ENG||L1|PF|S1|Y|A1|||D1|RXNORM|SCD|1|NA|0|N||",
             '2|ENG||L2|PF|S2|Y|A2|||D2|RXNORM|BN|2|"Quoted" brand|0|N|4096|']
    path = write(os.path.join(folder, "conso.rrf"), "\n".join(lines) + "\n")
    df = extracts.read_concept_file(spark, path)
    rows = {r.RXCUI: r for r in df.collect()}
    assert rows["1"].STR == "NA" and rows["1"].TS == "" and rows["1"].CVF == ""
    assert rows["2"].STR == '"Quoted" brand' and rows["2"].CVF == "4096"
    names = matching.resolve_names(spark.createDataFrame([("1",), ("2",)], "rxcui string"), df)
    assert {r.rxcui: r.name for r in names.collect()} == {"1": "NA", "2": '"Quoted" brand'}


def test_csv_names_trimmed_and_snake_cased(spark):
    folder = tempfile.mkdtemp(prefix="carelens-read-")
    path = write(os.path.join(folder, "svi.csv"), ' FIPS , RPL Themes\n"01001","0.5"\n')
    df = extracts.read_csv_table(spark, path, snake=True)
    assert df.columns == ["fips", "rpl_themes"]
    assert df.collect()[0].rpl_themes == "0.5"


def test_stack_extracts_by_name(spark):
    a = spark.createDataFrame([("1", "x")], "npi string, state string")
    b = spark.createDataFrame([("2",), ("2",)], "npi string")
    out = extracts.stack_extracts([a, b], "npi string, state string, amount double", spark)
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", None, None), ("2", None, None)]
    assert extracts.stack_extracts([], "npi string", spark).count() == 0


def test_fallback_names(spark):
    concepts = spark.createDataFrame([("1", "RXNORM", "SCD", "first", "N")],
                                     "RXCUI string, SAB string, TTY string, STR string, SUPPRESS string")
    history = spark.createDataFrame([("2", "retired name", "SBD"), ("1", "ignored", "IN")],
                                    "rxcui string, name string, tty string")
    universe = spark.createDataFrame([("1",), ("2",), ("3",)], "rxcui string")
    got = {r.rxcui: (r.name, r.brand_generic) for r in matching.resolve_names(universe, concepts, history).collect()}
    assert got == {"1": ("first", "generic"), "2": ("retired name", "brand"), "3": ("(unknown)", "")}
