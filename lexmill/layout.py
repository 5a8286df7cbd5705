"""Directory layout of corpora, shards and tiers under a store's root path."""

from dataclasses import dataclass

# Percentage of shards included in each tier of a scaling experiment.
TIER_PERCENTS = (25, 75, 100)

# Default collections for each raw-text tier. The keys are labels, not percentages.
TIER_COLLECTIONS = {
    25: ("novelas",),
    75: ("novelas", "comentarios", "corpus"),
    100: ("novelas", "comentarios", "corpus", "wikipedia"),
}


@dataclass(frozen=True)
class StoreLayout:
    """Literal path prefixes. A tier's directory is `<prefix><tier number>/`."""

    corpus: str = "input/"
    shards: str = "output/csv_limpios/part-"
    raw_tiers: str = "input_escala/crudos_"
    csv_tiers: str = "input_escala/csv_"


DEFAULT_LAYOUT = StoreLayout()
