from cohortspark.operators import batching, codes, cohort, notes
from tests.helpers import at


def test_diagnosis_flags_worked_example(spark):
    dictionary = spark.createDataFrame([("a", "", "1", ""), ("b", "", "1", ""), ("c", "", "2", "")],
                                       "icd_code string, icd_description string, ccs_code string, ccs_description string")
    definition = spark.createDataFrame([("x", "CCS", "1"), ("y", "ICD", "c"), ("z", "ICD", "missing")],
                                       "disease_state string, type string, code string")
    diag = spark.createDataFrame([("e1", "a", "Final"), ("e2", "c", "Working"), ("e4", "b", "Final"),
                                  ("e4", "b", "Final"), ("e5", "a", None)],
                                 "pie_id string, diag_code string, diag_type string")
    ids = spark.createDataFrame([("e1",), ("e2",), ("e3",)], "pie_id string")
    flags = cohort.diagnosis_flags(diag, codes.expand_codes(dictionary, definition), ids, ["x", "y", "z"])
    assert flags.columns == ["pie_id", "x", "y"]
    assert sorted(tuple(r) for r in flags.collect()) == [
        ("e1", True, False), ("e2", False, False), ("e3", False, False), ("e4", True, False)]


def test_pregnancy_screen_is_a_bag(spark):
    dictionary = spark.createDataFrame([("p1", "", "177", ""), ("p2", "", "189", "")],
                                       "icd_code string, icd_description string, ccs_code string, ccs_description string")
    diag = spark.createDataFrame([("e1", "p1", "Final"), ("e2", "p2", "Final")],
                                 "pie_id string, diag_code string, diag_type string")
    labs = spark.createDataFrame([("e1", "Positive"), ("e1", "Positive"), ("e3", "positive")],
                                 "pie_id string, lab_result string")
    got = sorted(r.pie_id for r in cohort.pregnancy_screen(labs, [(diag, dictionary)]).collect())
    assert got == ["e1", "e1", "e1"]


def test_batch_ids_keeps_order_and_repeats(spark):
    ids = spark.createDataFrame([(x,) for x in ["c", "a", "e", "b", "d", "b"]], "pie_id string")
    got = sorted(tuple(r) for r in batching.batch_ids(ids, size=2, partitions=3).collect())
    assert got == [(1, "a;b"), (2, "b;c"), (3, "d;e")]


def test_within_intervals_worked_example(spark):
    ev = spark.createDataFrame([("e1", at(0)), ("e1", at(24)), ("e1", at(49)), ("e1", None)],
                               "pie_id string, lab_datetime timestamp")
    iv = spark.createDataFrame([("e1", at(0), at(24)), ("e1", at(24), at(48)), ("e1", at(30), None)],
                               "pie_id string, start_datetime timestamp, stop_datetime timestamp")
    got = sorted(r.lab_datetime for r in cohort.within_intervals(ev, iv).collect())
    assert got == [at(0), at(24), at(24)]


def test_inr_goal_examples(spark):
    # made-up note texts for the test
    cases = {"2.0-3.0": (2, 3), "INR 2-3": (2, 3), "2 to 3": (2, 3), "200-300": (2, 3), "2.5": (2, 3),
             "25-35": (2.5, 3.5), "3": (2.5, 3.5), ">2": (2, 3.5), "<3": (1.5, 3), "see note": (None, None),
             "2.0": (1.5, 2.5), "2-3 (since 2015)": (2, 3), "2-3": (2, 3), "2 3": (2, 3), "203": (2, 3), "greater than 2": (2, 3.5),
             "Goal 2.5": (2, 3), "2.5 +/- 0.5": (None, None), ".5-3": (0.5, 3), "3.0 x 3 months": (None, None), "2-3 for 6 months": (2, 3)}
    rows = [("e1", at(i), "INR Range", text) for i, text in enumerate(cases)]
    df = spark.createDataFrame(rows, "pie_id string, warfarin_datetime timestamp, warfarin_event string, warfarin_result string")
    got = {r.warfarin_datetime: (r.goal_low, r.goal_high) for r in notes.inr_goals(df).collect()}
    assert {text: got[at(i)] for i, text in enumerate(cases)} == cases


def test_indication_examples(spark):
    # made-up indication texts for the test
    cases = {"Atrial fibrillation": {"afib"}, "Deep vein thrombosis": {"dvt"}, "deep vein thrombosis": {"thrombus"},
             "Pulmonary embolism": {"pe"}, "DVT prophylaxis": {"prophylaxis"}, "LVAD": {"vad"},
             "mechanical valve": {"valve", "stroke"}, "hypercoagulable": {"hypercoag", "pe"}, "unknown": {"other"}}
    rows = [("e1", at(i), "Warfarin Indication", text) for i, text in enumerate(cases)]
    df = spark.createDataFrame(rows, "pie_id string, warfarin_datetime timestamp, warfarin_event string, warfarin_result string")
    flags = [c for c in notes.indication_flags(df).columns if c not in ("pie_id", "warfarin_datetime")]
    got = {r.warfarin_datetime: {f for f in flags if r[f]} for r in notes.indication_flags(df).collect()}
    assert {text: got[at(i)] for i, text in enumerate(cases)} == cases


def test_snapshots_round_trip_as_bags(spark, scratch):
    from cohortspark.sources.snapshots import load_tables, save_tables
    from tests.compare import assert_same_rows

    # made-up rows for the test, with a repeated row and NULLs
    visits = spark.createDataFrame([("e1", None), ("e1", None), ("e2", 3.5)], "pie_id string, weight double")
    other = spark.createDataFrame([(1,)], "x int")
    target = f"{scratch}/snap"
    assert save_tables({"visits": visits, "other": other}, target, "visit") == ["visits"]
    save_tables({"visits": visits}, target, "visit")  # replaces the earlier snapshot
    loaded = load_tables(spark, target)
    assert list(loaded) == ["visits"]
    assert loaded["visits"].schema == visits.schema or loaded["visits"].dtypes == visits.dtypes
    assert_same_rows(loaded["visits"].collect(), visits.collect(), visits.columns)


def test_drug_selection_compares_defined_names_exactly(spark):
    # made-up doses and definition for the test
    from cohortspark.operators import cohort

    doses = spark.createDataFrame([("e1", "Heparin"), ("e2", "warfarin")], "pie_id string, med string")
    classes = spark.createDataFrame([], "med_class string, med_name string")
    definition = spark.createDataFrame([("Heparin", "med", "sched"), ("warfarin", "med", "sched")],
                                       "name string, type string, group string")
    got = cohort.select_scheduled_meds(doses, classes, definition).collect()
    assert [(r.pie_id, r.med) for r in got] == [("e2", "warfarin")]


def test_quoted_fields_are_trimmed(spark, scratch):
    # made-up file for the test: padded and blank quoted fields, columns in any order
    import os

    from cohortspark.sources.extracts import read_csv_files

    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as file:
        file.write('x, "y"\n" 2, to 3 ","  "\nNA,b\n')
    rows = read_csv_files(spark, [path]).collect()
    assert [(r.x, r.y) for r in rows] == [("2, to 3", None), (None, "b")]


def test_blood_products_keep_what_stands_before_the_name(spark):
    from cohortspark.sources.layouts import layout

    cases = {"Washed RBC Leukoreduced": "Washed prbc", "PRBC": "prbc", "FFP Thawed": "ffp", "Cryo x": "cryo",
             "Platelet Apheresis": "platelet", "Albumin": "Albumin"}
    df = spark.createDataFrame([(k, k) for k in cases], "raw string, blood_prod string")
    assert {r.raw: r.blood_prod for r in layout("blood").clean(df).collect()} == cases


def test_drug_names_are_found_as_text_or_as_patterns(spark):
    from cohortspark.operators.codes import classes_of_meds
    drugs = [("a", "Insulin (regular)"), ("b", "heparin"), ("c", "heparin-lock"), ("d", "caf\u00c9"), ("e", "aspirin")]
    drugs = spark.createDataFrame(drugs, "med_class string, med_name string")
    for names, want in [(["HEPARIN", "heparin", None], "bc"), (["n-l"], "c"), (["in$"], "be"), (["(reg"[1:]], "a"), (["INSULIN .reg"], "a"),
                        (["caf\u00c9"], "d"), (["heparins"], ""), ([""], "abcde")]:
        given = spark.createDataFrame([(n,) for n in names], "med string")
        assert "".join(sorted(r.med_class for r in classes_of_meds(drugs, given).collect())) == want, names
