"""Fleet questions and keyword gaps on small made-up logs and messages."""

from datetime import date, datetime

from tidings.operators.fleet import confirm_upgrades, fleet_digest, pending_upgrades

HEADER = "==> Upgrading {} outdated packages:\n"


def at(day, hour):
    return datetime(2024, 1, day, hour)


def logs(spark):
    rows = [
        (1, "a", "update", at(1, 9), 0, "x\n==> Outdated packages\r\nphp@8.2 \t jq\r\n==> Outdated packages\n==> Done"),
        (1, "a", "upgrade", at(1, 10), 1, HEADER.format(2) + "php@8.2 8.2.1 -> 8.2.2\njq 1.6 -> 1.7\n"
         "/opt/php/8.2.2: 1,424 files\n/opt/jq/1.7 (18 files)"),
        (2, "b", "update", at(1, 23), None, "==> Outdated packages\nphp jq"),
        (2, "b", "upgrade", at(2, 0), 0, HEADER.format(1) + "jq 1.6 -> 1.7"),
        (3, "b", "update", at(3, 9), 0, "==> Outdated packages\njq"),
        (3, "b", "upgrade", at(3, 9), 0, None),
    ]
    return spark.createDataFrame(rows + rows[:2], "run_id long, host string, step string, started_at timestamp, "
                                                  "exit_code int, output string")


def test_pending_upgrades(spark):
    found = {tuple(r) for r in pending_upgrades(logs(spark)).collect()}
    assert found == {("b", "php", at(1, 23), 1), ("b", "jq", at(3, 9), 1)}


def test_confirm_upgrades(spark):
    found = {tuple(r) for r in confirm_upgrades(logs(spark)).collect()}
    assert found == {(1, 2, "a", "php@8.2", "8.2.2", 1, True), (1, 3, "a", "jq", "1.7", 1, False),
                     (2, 2, "b", "jq", "1.7", 0, False)}


def test_fleet_digest(spark):
    found = {r.day: (r.hosts, r.failed, r.watched, [tuple(p) for p in r.packages])
             for r in fleet_digest(logs(spark)).collect()}
    assert found == {date(2024, 1, 1): (2, ["a", "b"], ["a"], [("jq", 2), ("php@8.2", 1)]),
                     date(2024, 1, 3): (1, [], [], [])}
