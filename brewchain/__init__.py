"""brewchain: Spark analytics over the logs of many runs of a three-tier beer supply chain game.

The chain is Factory -> Wholesale -> Retail -> Market. Each run logs trades, company snapshots,
contract events, market demand, negotiations and model settings. The library normalizes those logs
across many runs at once and computes profit and value reports, supply mix, contract timelines,
stock allocation, backlog, inventory and cash ledgers, scorecards and reply audits, all as
DataFrame-to-DataFrame operators keyed by ``run_id``.
"""

from brewchain.params import GameParams, DEFAULT_PARAMS

__all__ = ["GameParams", "DEFAULT_PARAMS"]
