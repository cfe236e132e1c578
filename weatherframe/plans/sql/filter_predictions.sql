SELECT * FROM nested_predictions WHERE province = 'Zêm Vrạ' AND datetime = '2026-05-03 12:00:00'
