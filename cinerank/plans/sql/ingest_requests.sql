SELECT request_id, user_input, k, requested_at FROM rec_requests
