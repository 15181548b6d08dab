"""Structured Streaming jobs over the payment feed and the statement change feed."""
