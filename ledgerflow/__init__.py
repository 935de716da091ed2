"""Flow, peg-risk and freeze-risk analytics for token ledgers, on Apache Spark."""

from ledgerflow.functions.times import Period
from ledgerflow.ledger import Ledger
from ledgerflow.session import build_session
from ledgerflow.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse", "build_session"]
