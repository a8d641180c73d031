SELECT * FROM {{build_user_exposure}}
