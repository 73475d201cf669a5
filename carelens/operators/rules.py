"""Rule-based recommendations evaluated on unit metrics.

A rule is data: an id, a role, an action text and a list of conditions
``(metric, op, value)``. All conditions must hold for the rule to fire; a
metric that is missing from the table or null fails its condition, and an
empty condition list always fires. Evaluation is a projection per unit row
(no shuffle): every rule becomes a struct that is kept only when it fires.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: str
    role: str
    action: str
    when: tuple = field(default_factory=tuple)


def role_of(rule_id: str) -> str:
    for prefix, role in (("ma_", "market_access"), ("msl_", "msl"), ("medaff_", "medical_affairs")):
        if rule_id.startswith(prefix):
            return role
    return "other"


def _rule(rule_id: str, action: str, *when) -> Rule:
    return Rule(rule_id, role_of(rule_id), action, tuple(when))


# Default recommendation rules: thresholds on unit metrics.
DEFAULT_RULES = (
    _rule("ma_low_supply_high_ma", "Engage Advantage plans on access where specialist supply is thin.",
          ("supply", "<=", 45), ("ma_pct", ">=", 45)),
    _rule("ma_policy_watch", "Review the local billing articles with practice managers.",
          ("policy_articles", ">=", 1)),
    _rule("ma_340b_concentration", "Map covered-entity sites and their contract pharmacies.",
          ("ce_340b", ">=", 3)),
    _rule("msl_trial_sites", "Connect with investigators at the active trial sites.",
          ("trial_count", ">=", 1)),
    _rule("msl_no_trials_high_volume", "Explore investigator interest among high-volume injectors.",
          ("trial_count", "==", 0), ("utilization", ">=", 60)),
    _rule("medaff_low_biosimilar", "Share biosimilar evidence with injecting practices.",
          ("biosimilar_share_pct", "<=", 10), ("injectors", ">=", 1)),
    _rule("medaff_access_equity", "Plan outreach for vulnerable and rural patients.",
          ("access_risk", ">=", 70)),
    _rule("medaff_supply_desert", "Support referral pathways where injectors are scarce.",
          ("injectors", "<=", 2)),
)

_OPS = {
    "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
    ">": lambda a, b: a > b, "==": lambda a, b: a == b,
}


def _condition(df: DataFrame, metric: str, op: str, value) -> F.Column:
    if metric not in df.columns:
        return F.lit(False)
    v = F.col(metric).cast("double")
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & _OPS[op](v, F.lit(float(value))), F.lit(False))


def _evidence(df: DataFrame, rule: Rule) -> F.Column:
    items = []
    for metric, _, _ in rule.when:
        value = F.col(metric).cast("double") if metric in df.columns else F.lit(None).cast("double")
        items.append(F.struct(F.lit(metric).alias("metric"), value.alias("value")))
    if not items:
        return F.array().cast("array<struct<metric:string,value:double>>")
    return F.array(*items)


def rule_actions(metrics: DataFrame, rules=DEFAULT_RULES, key: str = "unit_id") -> DataFrame:
    """One row per (unit, fired rule) with role, action and the evidence pairs."""
    fired = []
    for rule in rules:
        cond = F.lit(True)
        for metric, op, value in rule.when:
            cond = cond & _condition(metrics, metric, op, value)
        fired.append(F.when(cond, F.struct(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.role).alias("role"),
                                           F.lit(rule.action).alias("action"),
                                           _evidence(metrics, rule).alias("evidence"))))
    kept = F.filter(F.array(*fired), lambda x: x.isNotNull())
    return metrics.select(key, F.inline(kept)).select(key, "rule_id", "role", "action", "evidence")
