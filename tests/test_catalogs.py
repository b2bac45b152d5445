"""The catalogs of checks and plugins, value by value, on tables made up for the test."""

from __future__ import annotations

import pytest

from hostlens.operators import findings as fnd
from hostlens.sources.tables import SCHEMAS

COMMON = [10079, 10172, 10249, 10539, 10595, 11026, 11040, 11422, 11459, 12107, 12217, 19552, 20007, 26925, 34460,
          35029, 35372, 40477, 41028, 42256, 47709, 54581, 57582]
CRITICAL = [26187, 44110, 63522, 77823]
GROUPS = {
    ("MS08-067", "?"): [34476, 34477, 34821], ("MS06-040", "?"): [22182, 22194], ("MS03-026", "?"): [11790, 11808],
    ("Adobe-", "PDF"): [47164, 47165, 48374, 48375], ("Java-Atomic", "Windows"): [57959, 64847, 66806],
    ("Java-Atomic", "UNIX"): [57956, 57961, 57991, 58084, 58130, 58148, 58179, 58605, 58606, 58840, 58866, 64164, 68459, 68487],
    ("MS05-039", "?"): [19402, 19408]}
SERVICES = {  # check: name, port, banner
    "P1": ("Telnet", 23, ""), "P2": ("telnet", 2323, "Linux telnetd"), "P3": ("ftp", 21, ""), "P4": ("tftp", 69, ""),
    "P5": ("finger", 79, ""), "P6": ("chargen", 19, ""), "P7": ("rlogin", 513, ""), "P8": ("pop3", 110, ""),
    "P9": ("x", 5900, "VNC protocol 3.8"), "P10": ("imap", 143, ""), "P11": ("ssh", 22, "SSH protocol 1.5"),
    "P12": ("snmp", 161, "")}
COMPLIANCE = {
    "K1": 'UNIX compliance 8.3 Account Expiration Remote "Password length is greater than equal 8." : [FAILED]',
    "K2": 'UNIX compliance 8.3 Account Expiration Remote "Maximum Password Age less than equal 90." : [FAILED]',
    "K3": "GEN001020 3.2.1.38 FAIL & root <> console", "K4": "hosts.equiv 3.2.1.85 hosts.equiv : [FAILED]"}


def inventory(spark, **tables: list[dict]) -> fnd.Findings:
    return fnd.Findings(**{name: spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
                           for name in ("hosts", "services", "vulns", "refs", "vulns_refs")})


@pytest.fixture(scope="module")
def one_host_per_plugin(spark):
    """Every plugin id from 10000 to 79999 that is in a catalog or next to one, each on a host of its own."""
    listed = {*COMMON, *CRITICAL, *(p for plugins in GROUPS.values() for p in plugins)}
    ids = sorted(listed | {p + 1 for p in listed} | {p - 1 for p in listed})
    return inventory(
        spark, hosts=[{"id": p, "address": str(p), "os_name": "Linux"} for p in ids],
        services=[{"id": p, "host_id": p, "port": 1, "proto": "tcp", "state": "open", "name": "x"} for p in ids],
        vulns=[{"id": p, "host_id": p, "service_id": p, "name": "x"} for p in ids],
        refs=[{"id": p, "name": f"NSS-{p}"} for p in ids], vulns_refs=[{"vuln_id": p, "ref_id": p} for p in ids])


@pytest.mark.parametrize("job,plugins", [(fnd.common_findings, COMMON), (fnd.critical_service_findings, CRITICAL)])
def test_plugin_lists(one_host_per_plugin, job, plugins):
    got = job(one_host_per_plugin).select("plugin_id", "address").collect()
    assert sorted(map(tuple, got)) == [(p, str(p)) for p in plugins]


def test_critical_groups(one_host_per_plugin):
    got = fnd.critical_host_findings(one_host_per_plugin).select("label", "qualifier", "address").collect()
    assert sorted(map(tuple, got)) == sorted((*group, str(p)) for group, plugins in GROUPS.items() for p in plugins)


def test_insecure_protocols(spark):
    services = [{"id": i, "host_id": 1, "port": port, "proto": "tcp", "state": state, "name": name, "info": info}
                for state in ("open", "closed") for i, (name, port, info) in enumerate(SERVICES.values())]
    f = inventory(spark, hosts=[{"id": 1, "address": "a"}], services=services, vulns=[{"id": 1, "host_id": 1, "name": "x"}],
                  refs=[{"id": 1, "name": "NSS-41028"}], vulns_refs=[{"vuln_id": 1, "ref_id": 1}])
    got = {tuple(r) for r in fnd.insecure_protocols(f).select("check", "service", "port").collect()}
    shown = {"P11": "SSHv1", "P12": "SNMPv1/2"}
    assert got == {(check, shown.get(check, name), port) for check, (name, port, _) in SERVICES.items()}


def test_compliance_checks(spark):
    vulns = [{"id": i, "host_id": i, "name": "Unix Compliance", "info": info} for i, info in enumerate(COMPLIANCE.values())]
    hosts = [{"id": i, "address": check, "os_name": "Linux"} for i, check in enumerate(COMPLIANCE)]
    got = fnd.compliance_findings(inventory(spark, hosts=hosts, vulns=vulns)).select("check", "address").collect()
    assert sorted(map(tuple, got)) == [(check, check) for check in COMPLIANCE]
