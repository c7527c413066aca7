"""Detection rules: a client is flagged when its count of rows with a given
HTTP status is strictly greater than a threshold.

Rules are plain data so that they can come from a table. Their priority orders
them when one client matches several: the first matching rule names the client
and supplies its count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    status: int
    threshold: int
    priority: int

    @property
    def count_col(self) -> str:
        return f"n_{self.name}"

    @property
    def flag_col(self) -> str:
        return f"is_{self.name}"

    def flag(self) -> Column:
        return F.col(self.count_col) > F.lit(self.threshold)


# The three rules of the shop's security view: name, status, threshold, priority.
BRUTE_FORCE = Rule("brute_force", 401, 10, 1)
SCANNER = Rule("scanner", 404, 10, 2)
SCRAPER = Rule("scraper", 200, 30, 3)
DEFAULT_RULES = (BRUTE_FORCE, SCANNER, SCRAPER)

# Intrusion views look at password guessing and scanning only.
INTRUSION_RULES = (BRUTE_FORCE, SCANNER)

# A rules table is configuration; refuse to pull anything larger to the driver.
MAX_RULES = 1000


def rules_from_table(df: DataFrame) -> tuple[Rule, ...]:
    """Read rules from a (rule, status, threshold, priority) table, in priority order."""
    rows = df.select("rule", "status", "threshold", "priority").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"a rules table may hold at most {MAX_RULES} rows")
    rules = [Rule(r["rule"], int(r["status"]), int(r["threshold"]), int(r["priority"]))
             for r in rows]
    return tuple(sorted(rules, key=lambda r: (r.priority, r.name)))


def rules_array(rules) -> Column:
    """The rules as an array literal of structs, for exploding per row or group."""
    return F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.status).alias("status"),
                 F.lit(r.threshold).cast("bigint").alias("threshold"),
                 F.lit(r.priority).alias("priority"))
        for r in rules])


def matching_rules(rules, status: Column) -> Column:
    """Array of the rules whose status equals ``status``."""
    return F.filter(rules_array(rules), lambda r: r["status"] == status)
