"""apportion: allocate billed amounts (emissions, cost) to the projects that caused them, on Spark."""

from apportion.operators.allocation import Allocation, ReconciliationError

__all__ = ["Allocation", "ReconciliationError"]
