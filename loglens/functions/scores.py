"""Rule-based request risk score used to label training data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agent string of the shop's own client; its requests are trusted.
TRUSTED_AGENT = "Java HTTP Client/v1.23.0"


def risk_score(
    method="method", http_code="httpCode", user_agent="userAgent", ignore_case: bool = False
) -> Column:
    """3 for method 'delete', 5 for a 4xx status, 1 for an untrusted agent.

    The method test is exact (so 'DELETE' adds nothing) unless ``ignore_case``.
    A null method or status adds nothing; a null agent counts as untrusted.
    """
    m = F.col(method) if isinstance(method, str) else method
    code = F.col(http_code) if isinstance(http_code, str) else http_code
    agent = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    is_delete = (F.lower(m) == "delete") if ignore_case else (m == "delete")
    return (
        F.when(is_delete, 3).otherwise(0)
        + F.when(code.between(400, 499), 5).otherwise(0)
        + F.when(agent.eqNullSafe(F.lit(TRUSTED_AGENT)), 0).otherwise(1)
    ).cast("int")
