"""Analytics on the bipartite graph of readers and books."""
