"""Energy and carbon analytics for building portfolios, on Apache Spark."""

from wattledger.portfolio import Portfolio
from wattledger.session import build_session
from wattledger.sources.namespace import Namespace

__all__ = ["Namespace", "Portfolio", "build_session"]
