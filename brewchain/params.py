"""Game parameters the accounting rules depend on.

The values are the game's defaults; every operator that needs one takes a ``GameParams`` so a run
played with other settings can be analysed the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The three companies of the chain, upstream first. This is also the tie-break order of reports.
COMPANIES = ("Factory", "Wholesale", "Retail")

# The two supply edges (seller, buyer) between companies.
EDGES = (("Factory", "Wholesale"), ("Wholesale", "Retail"))

# Delivery types a supply-mix report distinguishes.
MIX_TYPES = ("flexible", "fixed", "on_spot", "backlog")


@dataclass(frozen=True)
class GameParams:
    starting_money: float = 10000.0
    starting_inventory: float = 300.0
    # Base selling price per company.
    base_prices: dict = field(default_factory=lambda: {"Factory": 2.0, "Wholesale": 4.0, "Retail": 6.0})
    # Backlog fee per unit owed per round, by the owing seller.
    backlog_fees: dict = field(default_factory=lambda: {"Factory": 2.0, "Wholesale": 4.0, "Retail": 0.0})
    # Price the analyzer reports value stock at (the retail price).
    valuation_price: float = 6.0
    retail_price: float = 6.0
    # Contract price multipliers on the seller's base price.
    fixed_multiplier: float = 1.1
    flexible_multiplier: float = 1.2
    # Flexible contracts let the buyer call amount x (1 -/+ band).
    flexible_band: float = 0.2
    storage_cap: float = 1000.0
    storage_cost: float = 0.5
    production_cap: int = 500
    production_cost: float = 0.0
    # A dialogue stops after this many exchanges (two messages each).
    exchanges: int = 10

    @property
    def message_cap(self) -> int:
        return 2 * self.exchanges

    @property
    def chain_baseline(self) -> float:
        # The analyzer's chain baseline assumes three companies, whatever the snapshot holds.
        return 3 * self.starting_money


DEFAULT_PARAMS = GameParams()
