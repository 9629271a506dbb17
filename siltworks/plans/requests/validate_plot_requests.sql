-- uses: checked_requests
SELECT request_id, status, n_unknown, first_unknown FROM checked_requests
