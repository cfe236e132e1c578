SELECT * FROM answer_prediction_requests
