"""Building blocks: snapshots, link graphs, the rank loop, ordering, sketches and random surfers."""
