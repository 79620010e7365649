SELECT src_pos, ultimo_login AS login_at, login_state FROM user_rows
