"""Reports, risk metrics and cost accounting built on the portfolio valuation."""
