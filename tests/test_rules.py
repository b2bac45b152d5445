"""Rule files: validation and loading against the sequential model."""

from __future__ import annotations

from collections import defaultdict

import pytest

import models
from conftest import data_root
from hostlens.sources import rules as rl
from hostlens.sources.tables import read_table


def _files(lines_df, pack):
    files = defaultdict(list)
    for r in lines_df.filter(f"pack = '{pack}'").collect():
        files[r.file_name].append((r.line_no, r.line))
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_and_loading_match_model(spark, folder):
    lines = read_table(spark, str(data_root() / folder), "rule_lines")
    for pack, errors, load, model_err, model_load in [
        ("banner", rl.banner_rule_errors, rl.banner_rules, models.banner_errors,
         models.load_banner),
        ("web", rl.web_rule_errors, rl.web_rules, models.web_errors, models.load_web),
    ]:
        files = _files(lines, pack)
        want_err = {(f, n, e) for f, ls in files.items() for n, e in model_err(ls)}
        got_err = {tuple(r) for r in errors(lines).collect()}
        assert got_err == want_err
        want_rules = {(f, *r.values()) for f, ls in files.items() for r in model_load(ls)}
        got_rules = {tuple(r) for r in load(lines).collect()}
        assert got_rules == want_rules


def _lines(spark, pack, file_name, texts):
    rows = [(pack, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "pack string, file_name string, line_no int, line string")


BANNER_HEADER = "os_name,os_flavor,port,service_name,info_pattern,purpose,prev_os_name"


def test_banner_errors_hand_cases(spark):
    # made-up rule lines for the test: a '%' port, a lone quote, five commas
    lines = _lines(spark, "banner", "t.csv", [
        BANNER_HEADER, "A,,%,ssh,%x%,r,Unknown", "B's,,22,ssh,%x%,r,Unknown",
        "C,,22,ssh,%x%,r", "   ", " ,,22,,,,", "D,,22,,,,"])
    got = sorted(tuple(r) for r in rl.banner_rule_errors(lines).collect())
    assert got == [("t.csv", 2, "bad_port"), ("t.csv", 3, "odd_quotes"),
                   ("t.csv", 4, "comma_count"), ("t.csv", 6, "blank_os_name")]


def test_empty_banner_file_is_one_error(spark):
    lines = _lines(spark, "banner", "e.csv", [""])
    assert [tuple(r) for r in rl.banner_rule_errors(lines).collect()] == [
        ("e.csv", 0, "empty_file")]
    assert rl.web_rule_errors(_lines(spark, "web", "e.csv", [""])).count() == 0


def test_load_refuses_a_file_with_errors(spark):
    lines = _lines(spark, "banner", "bad.csv", [BANNER_HEADER, "Too,Many,Commas,Here,a,b,c,d"])
    with pytest.raises(rl.RuleValidationError) as err:
        rl.load_rule_file(lines, "banner", "bad.csv")
    assert err.value.errors == [(2, "comma_count")]
    assert rl.banner_rules(lines).count() == 0


def test_load_keeps_values_and_order(spark):
    lines = _lines(spark, "web", "w.csv", [
        "os_name,os_flavor,grep_pattern,info,purpose,only_unknown",
        "Cam, C1 ,<title>Cam,,camera, TRUE ", "Pump,,Pump UI,review,medical,"])
    got = rl.load_rule_file(lines, "web", "w.csv")
    assert [r["rule_id"] for r in got] == [2, 3]
    assert got[0]["os_flavor"] == " C1 " and got[0]["only_unknown"] is True
    assert got[1]["only_unknown"] is False


def test_read_rule_files_numbers_lines(spark, tmp_path):
    # a made-up rule pack for the test, with a blank line and a trailing newline
    text = BANNER_HEADER + "\nA,,22,ssh,%x%,r,Unknown\n\nB,,,,%y%,s,\n"
    (tmp_path / "pack.csv").write_text(text)
    (tmp_path / "empty.csv").write_text("")
    lines = rl.read_rule_files(spark, [str(tmp_path / "pack.csv"), str(tmp_path / "empty.csv")],
                               "banner")
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("empty.csv", 1, ""), ("pack.csv", 1, BANNER_HEADER),
                   ("pack.csv", 2, "A,,22,ssh,%x%,r,Unknown"),
                   ("pack.csv", 3, ""), ("pack.csv", 4, "B,,,,%y%,s,")]
    rules = rl.load_rule_file(lines, "banner", "pack.csv")
    assert [(r["rule_id"], r["os_name"], r["port"]) for r in rules] == [(2, "A", 22),
                                                                        (4, "B", None)]
    with pytest.raises(rl.RuleValidationError) as err:
        rl.load_rule_file(lines, "banner", "empty.csv")
    assert err.value.errors == [(0, "empty_file")]
    with pytest.raises(rl.RuleValidationError) as err:
        rl.load_rule_file(lines, "banner", "absent.csv")
    assert err.value.errors == [(0, "missing_file")]
