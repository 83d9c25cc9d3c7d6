"""Column expressions shared by the operators."""

from vintagekit.functions.parsing import strict_date, strict_value
from vintagekit.functions.periods import annualised, headline, prior_period, open_end

__all__ = ["strict_date", "strict_value", "annualised", "headline", "prior_period", "open_end"]
