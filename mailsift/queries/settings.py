"""Parameters for the built-in jobs. Dates and times are fixed so results are reproducible."""

from __future__ import annotations

from datetime import date, datetime

from mailsift.rules import DEFAULT_KEYWORDS

RUN_TIME = datetime(2025, 10, 13, 10, 0)

FIRST_DAY = date(2025, 9, 1)
LAST_FULL_DAY = date(2025, 10, 12)
RULE_CHANGE_DAY = date(2025, 9, 22)
# Start date for recent mail. Models are trained on earlier mail and tested on recent mail.
RECENT_FROM = date(2025, 10, 1)
LAST_DAYS = 3
# Retention period for stored mail.
RETENTION_DAYS = 30

# Ruleset names in the central block lists.
CURRENT, PROPOSED = "current", "proposed"

# The default keywords plus three whose spelling varies in width, kana script, case and spacing.
EXTENDED_KEYWORDS = (*DEFAULT_KEYWORDS, "スキルシート", "license", "SKILL SHEET")

# The recruiters' saved search queries.
SEARCHES = ("ＪＡＶＡ", "C++", "りもーと SQL", "単価 長期")
