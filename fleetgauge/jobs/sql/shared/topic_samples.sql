SELECT *, cpu_user::BIGINT + cpu_system AS busy FROM topic_outcomes WHERE outcome = 'valid'
