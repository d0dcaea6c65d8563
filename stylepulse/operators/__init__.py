"""Lazy DataFrame operators: funnels, sales marts, trend scoring, backtest, reports and preparation steps."""
