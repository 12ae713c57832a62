"""DataFrame operators: series building, reports and the ARIMA model operators."""
