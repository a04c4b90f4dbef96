from cleanroom.operators import clusters as ops

CLUSTERS = "position long, cluster_id string, images array<struct<id:string,path:string,label:string,filename:string>>"


def _clusters(spark):
    rows = [
        (0, "dc_1", [("1", "train/a/1.png", "cat", None), ("2", "val/2.png", "cat", None)]),
        (1, "dc_1", [("3", "train/a/3.png", "cat", None), ("4", "val/4.png", "dog", None), ("5", "train/b/5.png", "dog", None)]),
        (2, None, [("6", "train/a/6.png", "cat", None), ("7", "train/b/7.png", "dog", None), (None, "train/c/8.png", None, None)]),
        (3, None, [("9", None, "cat", "val_9.png"), ("10", "train/valley/10.png", "cat ", None)]),
        (4, "dc_2", [("11", "train/a/11.png", "cat", None)]),
    ]
    return spark.createDataFrame(rows, CLUSTERS)


def test_verdicts_and_both_removal_modes(spark):
    m = ops.flatten_clusters(_clusters(spark))
    v = {r.cluster_key: (r.leak_type, r.action, r.num_labels) for r in ops.classify_clusters(m).collect()}
    assert v == {
        0: ("same_label", "REMOVE_VAL", 1),
        1: ("different_labels", "REVIEW_MANUAL", 2),
        2: ("multi_label_no_leak", "REVIEW_LABELS", 3),
        3: ("multi_label_no_leak", "REVIEW_LABELS", 2),  # 'valley' makes both members validation
    }
    verdicts = ops.classify_clusters(m)
    assert {r.image_id for r in ops.val_removal_list(m, verdicts).collect()} == {"2", "4"}
    assert {r.image_id for r in ops.val_removal_list(m, verdicts, conflicts_as_leaks=True).collect()} == {"2", "4", "9", "10"}


def test_resolve_policies(spark):
    m = ops.flatten_clusters(_clusters(spark))
    v = ops.classify_clusters(m)
    major = {r.image_id: (r.proposed_action, r.proposed_label) for r in ops.resolve_cluster_labels(m, v).collect()}
    assert major["3"] == ("relabel", "dog") and major["4"] == ("keep", None)
    assert major["6"] == ("keep", None) and major["7"] == ("relabel", "cat")
    removed = {r.proposed_action for r in ops.resolve_cluster_labels(m, v, "remove_all").collect()}
    assert removed == {"remove"}
    one = {r.image_id: r.proposed_action for r in ops.resolve_cluster_labels(m, v, "keep_one").collect()}
    assert one["3"] == "keep" and one["4"] == "remove" and one["5"] == "remove" and one["6"] == "keep"


def test_flat_member_table_gives_the_same_verdicts(spark):
    nested = ops.flatten_clusters(_clusters(spark))
    flat = nested.select(
        nested["cluster_key"].cast("string").alias("group"), "image_id", "image_path", "label"
    )
    members = ops.members_from_table(flat, cluster_col="group")
    want = {(r.cluster_key, r.leak_type, r.num_labels) for r in ops.classify_clusters(nested).collect()}
    got = {(int(r.cluster_id), r.leak_type, r.num_labels) for r in ops.classify_clusters(members).collect()}
    assert got == want


def test_duplicate_components_equal_union_find(spark):
    import random

    from cleanroom.operators.components import duplicate_components

    rng = random.Random(5)
    base = [rng.getrandbits(63) for _ in range(12)]
    rows = []
    for i in range(80):
        v = base[i % 12]
        for b in rng.sample(range(63), rng.randint(0, 2)):
            v ^= 1 << b
        rows.append((f"p{i:03d}", v))
    rows += [("blank1", 0), ("blank2", 0), ("blank3", 1)]
    parent = {p: p for p, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (p, a) in enumerate(rows):
        for q, b in rows[i + 1 :]:
            if bin(a ^ b).count("1") <= 2:
                parent[find(p)] = find(q)
    groups = {}
    for p, _ in rows:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}
    df = spark.createDataFrame([(p, "train", v) for p, v in rows], "image_path string, split string, phash long")
    got = {r.image_path: (r.component, r.size) for r in duplicate_components(df, threshold=2).collect()}
    assert got == want
