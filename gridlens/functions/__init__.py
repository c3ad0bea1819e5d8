"""Column -> Column helpers shared by the analyses (all JVM-side expressions)."""

from gridlens.functions.numeric import (band, clipped_outage_pct, nan_to_null, pct_rank,
                                        safe_ratio, sum_or_zero)
from gridlens.functions.text import (critical_exact, critical_mentioned, is_total_label,
                                     plain_decimal, tidy_label)

__all__ = ["band", "clipped_outage_pct", "nan_to_null", "pct_rank", "safe_ratio",
           "sum_or_zero", "critical_exact", "critical_mentioned", "is_total_label",
           "plain_decimal", "tidy_label"]
