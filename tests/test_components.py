from claimsieve.operators import components


def test_components_with_a_hub(spark, monkeypatch):
    """One node linked to most others, a long chain, and links in both directions."""
    monkeypatch.setattr(components, "HUB_LINKS", 20)
    edges = [(500, i) for i in range(100, 400)] + [(i + 1, i) for i in range(1_000, 1_040)] + [(7, 8), (8, 7), (9, 9)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 100 for i in [*range(100, 400), 500]} | {i: 1_000 for i in range(1_000, 1_041)} | {7: 7, 8: 7}
    assert {r.node: r.component for r in found.collect()} == expected
