SELECT * EXCLUDE (t, kmh) FROM scene_passages
