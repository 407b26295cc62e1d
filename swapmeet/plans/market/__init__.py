"""Market analysis of the stored offers: supply, demand and multi-party swaps."""

from swapmeet.plans.market.demand import (
    explain_unmatched_offers,
    give_supply_demand,
    pattern_reach,
    suggest_take_corrections,
)
from swapmeet.plans.market.goods import rank_goods_by_desire, trade_chain_hops
from swapmeet.plans.market.swaps import (
    allocate_single_partner,
    clear_swap_rings,
    swap_ring_groups,
    three_way_swaps,
)

__all__ = [
    "allocate_single_partner",
    "clear_swap_rings",
    "explain_unmatched_offers",
    "give_supply_demand",
    "pattern_reach",
    "rank_goods_by_desire",
    "suggest_take_corrections",
    "swap_ring_groups",
    "three_way_swaps",
    "trade_chain_hops",
]
