"""Column expressions built from Spark's own functions (JVM side, codegen friendly)."""

from churnlens.functions.dates import day_diff, local_date, week_diff, weekday_name
from churnlens.functions.text import email_domain, json_text, not_staff_email, quoted_token
from churnlens.functions.numeric import round_half_even

__all__ = [
    "day_diff", "local_date", "week_diff", "weekday_name",
    "email_domain", "json_text", "not_staff_email", "quoted_token",
    "round_half_even",
]
