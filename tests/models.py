"""Plain sequential Python models of the rule engines and validators,
written from the specification, used as brute-force references."""

from __future__ import annotations

import re


def _strip(s: str) -> str:
    return s.strip()


def banner_errors(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    if not lines or (len(lines) == 1 and lines[0][1] == ""):
        return [(0, "empty_file")]
    out = []
    for no, raw in lines:
        line = _strip(raw)
        if not line:
            continue
        if line.count(",") != 6:
            out.append((no, "comma_count"))
            continue
        if no == 1:
            continue
        f = line.split(",")
        if not f[0].strip():
            out.append((no, "blank_os_name"))
        port = f[2].strip()
        if port and not re.fullmatch(r"[0-9]+", port):
            out.append((no, "bad_port"))
        if line.count("'") % 2:
            out.append((no, "odd_quotes"))
    return out


def web_errors(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    out = []
    for no, raw in lines:
        line = _strip(raw)
        if not line:
            continue
        if line.count(",") != 5:
            out.append((no, "comma_count"))
            continue
        if no == 1:
            continue
        f = line.split(",")
        if not f[0].strip():
            out.append((no, "blank_os_name"))
        if not f[2].strip():
            out.append((no, "blank_pattern"))
        if f[5].strip().lower() not in ("true", "false", ""):
            out.append((no, "bad_flag"))
    return out


def load_banner(lines):
    if banner_errors(lines):
        return []
    rules = []
    for no, raw in sorted(lines):
        if no == 1 or not raw.strip():
            continue
        f = raw.split(",")
        if not f[0].strip():
            continue
        port = f[2].strip()
        rules.append(dict(rule_id=no, os_name=f[0], os_flavor=f[1],
                          port=None if port in ("", "%") else int(port), service_name=f[3],
                          info_pattern=f[4], purpose=f[5], prev_os_name=f[6]))
    return rules


def load_web(lines):
    if web_errors(lines):
        return []
    rules = []
    for no, raw in sorted(lines):
        if no == 1 or not raw.strip():
            continue
        f = raw.split(",")
        if not f[0].strip():
            continue
        rules.append(dict(rule_id=no, os_name=f[0], os_flavor=f[1], grep_pattern=f[2],
                          info=f[3], purpose=f[4], only_unknown=f[5].strip().lower() == "true"))
    return rules


def like(value, pattern) -> bool:
    if value is None:
        return False
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, re.S) is not None


def banner_matches(services, rules):
    out = set()
    for s in services:
        for r in rules:
            ok = True
            if r["port"] is not None:
                ok = ok and s["port"] == r["port"]
            if r["service_name"] not in ("", "%"):
                ok = ok and s["name"] is not None and s["name"] == r["service_name"]
            if r["info_pattern"] not in ("", "%"):
                ok = ok and like(s["info"], r["info_pattern"])
            if ok:
                out.add((s["host_id"], r["rule_id"]))
    return out


def banner_fold(hosts, matches, rules):
    """Apply the rules one after the other, each seeing the earlier results."""
    state = {h["id"]: dict(h) for h in hosts}
    for r in sorted(rules, key=lambda r: r["rule_id"]):
        for hid, h in state.items():
            if (hid, r["rule_id"]) not in matches:
                continue
            if r["prev_os_name"] and h["os_name"] != r["prev_os_name"]:
                continue
            h["os_name"] = r["os_name"]
            h["comments"] = "banner-rule"
            if r["os_flavor"]:
                h["os_flavor"] = r["os_flavor"]
            if r["purpose"]:
                h["purpose"] = r["purpose"]
    return state


def bre_search(pattern: str, text: str) -> bool:
    """grep -i semantics for the subset of basic regex the rules use."""
    out = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if c == "." or c == "*":
            out.append(c if (c == "." or out) else re.escape(c))
        elif c == "^" and i == 0:
            out.append("^")
        elif c == "$" and i == len(pattern) - 1:
            out.append("$")
        else:
            out.append(re.escape(c))
        i += 1
    rx = re.compile("".join(out), re.I)
    return any(rx.search(line) for line in text.split("\n"))


def web_fold(hosts, matched_addresses, rules):
    state = {h["id"]: dict(h) for h in hosts}
    for r in sorted(rules, key=lambda r: r["rule_id"]):
        for h in state.values():
            if (h["address"], r["rule_id"]) not in matched_addresses:
                continue
            if r["only_unknown"] and h["os_name"] != "Unknown":
                continue
            h["os_name"] = r["os_name"]
            h["comments"] = "web-rule"
            for k in ("os_flavor", "info", "purpose"):
                if r[k]:
                    h[k] = r[k]
    return state
