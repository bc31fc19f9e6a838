"""Denial-constraint checking on Spark: parse rules, find the rows that break them."""
from nogood.operators.rule_table import parse_rules, syntax_errors, validate_rules
from nogood.operators.violations import check_rule, violations
from nogood.plans.rule import Rule, RuleSyntaxError, RuleValidationError
from nogood.plans.skew import SkewOptions
from nogood.sources.tables import Tables

__all__ = [
    "Rule", "RuleSyntaxError", "RuleValidationError", "SkewOptions", "Tables",
    "check_rule", "parse_rules", "syntax_errors", "validate_rules", "violations",
]
