"""Labelling rules and the fixed lists the jobs use.

Both classifiers test the lower-cased title for a keyword occurring anywhere
in it (case-sensitive, literal text) and the first rule with a match wins.
Rule tables are plain data so that a user can pass different ones.
"""

from __future__ import annotations

# Seniority rules in match order: (label, keywords). Titles matching none are "Mid".
SENIORITY_RULES = [
    ("Executive", ["vp", "vice president", "chief", "cto", "cio"]),
    ("Director", ["director", "head of"]),
    ("Senior", ["senior", "sr.", "lead", "principal", "staff"]),
    ("Junior", ["junior", "jr.", "associate", "entry"]),
    ("Manager", ["manager"]),
]
SENIORITY_DEFAULT = "Mid"
SENIORITY_LABELS = ["Executive", "Director", "Senior", "Mid", "Junior", "Manager"]

# Capability-domain rules in match order: (label, keywords). Titles matching
# none are "other". " manager" carries a significant leading space, and the
# upper-case "UI" and "IT" never match a lower-cased title.
DOMAIN_RULES = [
    ("data_ai", ["machine learning", "ml engineer", "ai", "deep learning"]),
    ("data_ai", ["data engineer", "etl", "analytics", "business intelligence", "data"]),
    ("cloud_infra", ["cloud", "devops", "site reliability", "sre", "infrastructure", "platform"]),
    ("security", ["security", "cyber", "soc", "threat", "vulnerability", "iam", "pentests"]),
    ("networking", ["network", "telecom", "5g", "csp", "routing", "switching", "communications"]),
    ("gtm", ["sales", "presales", "solutions architect", "account", "product manager",
             "product owner", " manager", "business development", "ventes"]),
    ("engineering", ["engineer", "developer", "software", "programmer", "architect", "platform",
                     "qa", "test", "software engineer", "backend", "frontend",
                     "platform engineer", "technical", "implementation", "UI", "deployment",
                     "migration", "IT"]),
    ("support_services", ["support", "service delivery", "field service", "technician",
                          "application,support"]),
]
DOMAIN_DEFAULT = "other"

# Labels a human reviewer may give; "product" is never produced by the rules.
REVIEW_DOMAINS = ["data_ai", "engineering", "cloud_infra", "security", "networking", "gtm",
                  "product", "support_services", "other"]

# Capability domains that count as technical hiring in Gold.
TECH_DOMAINS = ["engineering", "data_ai", "cloud_infra", "security", "networking"]

# One trailing legal suffix removed from an employer name: white space, the
# suffix, an optional dot, then the end of the name.
LEGAL_SUFFIX_PATTERN = r"\s+(inc|ltd|llc|corp|corporation)\.?$"

# Silver reads Bronze rows loaded after this time when Silver is missing or empty.
DEFAULT_MARK = "2000-01-01 00:00:00"

# Titles must be longer than this many characters (untrimmed) to be refined.
MIN_TITLE_LENGTH = 3

# Result pages fetched per employer and search run at most.
MAX_PAGES = 10


def domain_labels_in_order(rules=DOMAIN_RULES) -> list[str]:
    """Distinct labels of a rule table, in first-rule order."""
    seen: list[str] = []
    for label, _ in rules:
        if label not in seen:
            seen.append(label)
    return seen
